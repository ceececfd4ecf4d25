"""Near copies, mixing, search, sharding and packing against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import os
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from sondekit.llm import mixing, packing, sharding, simhash, topk
from sondekit.llm.components import connected_components
from sondekit.llm.tokens import default_tokenizer, encode, load_encoding


def reachable(values: list[int], distance: int) -> dict[int, int]:
    """The least value that each value reaches over steps of at most ``distance`` bits."""
    least, open_values = {}, sorted(values)
    for start in open_values:
        if start not in least:
            least[start], front = start, [start]
            while front:
                here = front.pop()
                near = [v for v in open_values if v not in least and ((v ^ here) % 2 ** 64).bit_count() <= distance]
                least.update(dict.fromkeys(near, start))
                front += near
    return least


def test_wide_blocks_for_many_fingerprints():
    assert [simhash.block_count(n, 4) for n in (0, 10 ** 6, 10 ** 8, 10 ** 10)] == [3, 3, 2, 2]


@pytest.mark.parametrize("crowd, distance, blocks", [(10 ** 9, 4, None), (8, 4, 3), (10 ** 9, 2, None), (10 ** 9, 4, 2), (8, 4, 2)])
def test_all_close_fingerprints_are_linked(spark, crowd, distance, blocks):
    r, values = random.Random(crowd + distance), set()
    for center in (r.getrandbits(64) for _ in range(12)):
        for _ in range(25):
            value = center
            for bit in r.sample(range(64), r.randrange(7)):
                value ^= 1 << bit
            values.add(value - (value >> 63 << 64))
    links = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance, crowd, blocks)
    roots = {x["node"]: x["root"] for x in connected_components(links).collect()}
    assert {v: roots.get(v, v) for v in values} == reachable(list(values), distance)


def test_a_long_chain_is_one_component(spark):
    nodes = random.Random(1).sample(range(10 ** 6), 200)
    chain = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(7, 7)], "a long, b long")
    found = connected_components(chain).collect()
    assert {x["root"] for x in found} == {min(nodes)} and {x["node"] for x in found} == set(nodes) - {min(nodes)}


def test_near_copies_of_odd_rows(odd, empty):
    groups = [(x["doc_id"], x["component_id"]) for x in simhash.group_near(odd).collect()]
    assert sorted(groups, key=str) == sorted(
        [(1, 1), (2, 2), (3, 2), (4, 2), (5, 5), (6, 1), (6, 1), (None, None), (8, 8), (9, 9)], key=str)
    kept = simhash.keep_first(odd)
    assert kept.columns == odd.columns
    assert sorted((x["doc_id"] for x in kept.collect()), key=str) == [1, 2, 5, 8, 9, None]
    assert simhash.group_near(empty).count() == simhash.keep_first(empty).count() == 0


def test_the_fingerprint_counts_the_bits_of_every_shingle():
    # Hashes of the definition, one shingle at a time.
    for text in ("", "One", "one two", "A b c d e A b c d", "ß Ä x\ty z\u00a0w v\n" * 9):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text)) if w]
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text) % 2 ** 64 == bits


def test_a_plain_classifier_gives_the_same_domains(spark):
    # Made-up documents; counts and probabilities by the definition of naive Bayes, word by word.
    texts = {0: ("a", "sea wave sea"), 1: ("a", "wave port"), 2: ("b", "hill goat"), 3: ("b", "goat path sea"), 4: (None, "Wave  GOAT new"), 5: (None, None)}
    documents = spark.createDataFrame([(i, t, d) for i, (d, t) in texts.items()], "doc_id long, text string, domain string")
    rows = {r["doc_id"]: r for r in mixing.rate_documents(documents, documents, {"a": 0.5, "b": 0.5}, "a").collect()}
    held = {d: [set(t.split()) for own, t in texts.values() if own == d] for d in "ab"}
    size = {d: sum(map(len, held[d])) + 0.1 * mixing.BUCKETS for d in "ab"}
    for i, (_, text) in texts.items():
        words = set((text or "").lower().split()) or {""}
        odds = {d: math.prod((sum(w in doc for doc in held[d]) + 0.1) / size[d] for w in words) for d in "ab"}
        assert rows[i]["a"] == pytest.approx(odds["a"] / sum(odds.values()), abs=1e-3)


def test_targets_out_of_reach_get_the_best_fit(spark, caplog):
    # Every document is half of either domain, so no rates can change the shares.
    scored = spark.createDataFrame([(float(t), [0.5, 0.5]) for t in range(1, 9)], "tokens double, domains array<double>")
    steps = mixing.fit_rates(scored, [0.9, 0.1], 0)
    assert "no rates meet the targets" in caplog.text and len(steps) < 100


def test_mixing_meets_the_targets(spark, odd, empty):
    # Made-up documents of two topics.
    r, topics = random.Random(4), {"sea": "wave tide ship port".split(), "hill": "rock path goat peak".split()}
    rows = [(i, " ".join(r.choices(topics["sea" if i % 4 else "hill"], k=r.randrange(5, 60))), "sea" if i % 4 else "hill")
            for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    labelled, targets = documents.where("doc_id < 200"), {"sea": 0.5, "hill": 0.5}
    rated = mixing.rate_documents(documents, labelled, targets, "sea").toPandas()
    tokens = [(rated.tokens * rated.rate * rated[k]).sum() for k in targets]
    assert tokens[0] == pytest.approx(tokens[1], rel=1e-3) and (rated.rate >= 0).all()
    mixed = mixing.mix(documents, labelled, targets, "sea")
    assert mixed.columns == documents.columns
    assert mixed.count() == rated.copies.sum()
    assert mixing.rate_documents(odd, labelled, targets, "sea").count() == odd.count()
    assert mixing.rate_documents(odd, labelled.limit(0), targets, "sea").count() == odd.count()
    assert mixing.mix(empty, labelled, targets, "sea").count() == 0


def test_the_pipeline_does_not_repeat_the_poor_documents_left(spark, tmp_path):
    # Made-up documents: four poor ones, 0.2 % of all, and enough toxic ones.
    r = random.Random(8)
    words = {"clean": "wave tide ship port".split(), "toxic": "bile venom spite scorn".split(), "poor": "%%% $$$ ### |||".split()}
    kinds = ["poor"] * 4 + ["toxic"] * 60 + ["clean"] * 1936
    documents = spark.createDataFrame([(i, " ".join(r.choices(words[k], k=40))) for i, k in enumerate(kinds)], "doc_id long, text string")
    labels = [(i, int(k == "toxic"), int(k != "poor")) for i, k in enumerate(kinds)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    mixed = corpus_pipeline.mix_domains(spark, documents, str(tmp_path))
    assert mixed.where("doc_id < 4").count() <= 4
    assert mixed.where("doc_id >= 64").count() == pytest.approx(1936, rel=0.01)


@pytest.mark.parametrize("low, high", [(-9, 9), (-2, 2), (10 ** 8, 10 ** 9)])
def test_top_k_equals_scoring_every_row(spark, low, high):
    r = np.random.default_rng(1)
    vectors = r.integers(low, high, (500, 6))
    vectors[100:220] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [(900, None), (None, [1] * 6), (901, []), (902, [5])], "vec_id long, v array<long>")
    found = topk.top_k(table, table.where("vec_id % 20 = 0 or vec_id = 902"), 5, lane_rows=40).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 500, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:5]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert [tuple(x) for x in found] == expected
    assert topk.top_k(table.limit(0), table, 5).count() == 0
    # Queries that are no rows themselves.
    strangers = spark.createDataFrame([(2000 + i, vectors[i].tolist()) for i in (1, 150)], "vec_id long, v array<long>")
    for i in (1, 150):
        scores = vectors @ vectors[i]
        assert [x["vec_id"] for x in topk.top_k(table, strangers, 5).where(f"query_id = {2000 + i}").orderBy("rank").collect()] == \
            np.lexsort((np.arange(500), -scores))[:5].tolist()


@pytest.mark.parametrize("cells, hot", [(4, 0), (64, 200), (16384, 40)])
def test_the_largest_shard_is_as_small_as_can_be(spark, monkeypatch, cells, hot):
    monkeypatch.setattr(sharding, "CELLS", cells)
    r = random.Random(cells)
    rows = [(i, f"{r.randrange(60)} " * r.randrange(1, 90)) for i in range(150)] + [(7, "copy " * 40)] * hot + [(None, None)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5).toPandas()
    groups: dict[str, int] = {}
    for _, text in rows:
        digest = hashlib.md5((text or "").encode()).hexdigest()
        groups[digest] = groups.get(digest, 0) + len(text or "") + 1
    sizes = [groups[d] for d in sorted(groups)]

    def fits(capacity: int) -> bool:
        shards, held = 1, 0
        for size in sizes:
            shards, held = (shards, held + size) if held + size <= capacity else (shards + 1, size)
        return shards <= 5

    least = sharding.least(max(sizes), sum(sizes), fits)
    assert len(found) == len(rows) and found.groupby("shard")["size"].sum().max() == least
    assert (found.groupby("text_crc32").shard.nunique() == 1).all()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))


def test_sharding_odd_rows(odd, empty):
    assert sharding.shard_documents(odd).count() == odd.count()
    assert sharding.shard_documents(empty).count() == 0


def test_a_window_is_filled_as_full_as_any_choice_can():
    r = random.Random(6)
    for _ in range(200):
        counts = {r.randrange(1, 40): r.randrange(1, 4) for _ in range(5)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * i for s in sums for i in range(n + 1)}
        room = r.randrange(1, 90)
        chosen = packing.fill_window(counts, room)
        assert all(n <= counts[x] for x, n in chosen.items())
        assert sum(x * n for x, n in chosen.items()) == max(s for s in sums if s <= room)


def test_packed_pieces_restore_every_document(odd, empty):
    tokenizer = default_tokenizer()
    packed = packing.pack(odd, tokenizer, 64).toPandas().sort_values(["sequence_id", "offset"])
    assert (packed.groupby("sequence_id").length.cumsum() - packed.length == packed.offset).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 64
    expected = []
    for row in odd.collect():
        ids = np.array([*encode(load_encoding(tokenizer), row["text"]), 1], "<u4")
        expected += [(row["doc_id"] or -1, s, zlib.crc32(ids[s:s + 64].tobytes()), len(ids)) for s in range(0, len(ids), 64)]
    got = packed.fillna(-1)[["doc_id", "start", "ids_crc32", "doc_tokens"]].astype(int).itertuples(index=False, name=None)
    assert sorted(got) == sorted(expected)
    assert packing.pack(empty, tokenizer, 64).count() == 0


def test_token_ids_equal_those_of_the_tokenizers_library(odd):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = default_tokenizer()
    other = tokenizers.Tokenizer.from_file(path)
    texts = [row["text"] or "" for row in odd.collect()] + ["end<|endoftext|> it's  two   blanks\r\n\n don't 12,5 "]
    assert [encode(load_encoding(path), t) for t in texts] == [other.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_white_space_of_any_length_is_encoded(blank):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    encoding = load_encoding(default_tokenizer())
    text = "before" + blank * 1_500_000 + "after <|endoftext|>"
    ids = encode(encoding, text)
    assert encoding.decode(ids) == text
    assert ids[-1] == encode(encoding, "<|endoftext|>")[0]
    assert ids[:1000] == encode(encoding, "before" + blank * 400_000 + "after")[:1000]

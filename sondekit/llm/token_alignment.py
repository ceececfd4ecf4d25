"""Texts under two tokenizers, lined up token by token, with how common each pairing is in the corpus.

Both tokenizers write the same bytes, so their tokens end at byte offsets of one text.  Offsets where
tokens of both end cut the text into groups.  They are found by galloping: every end of the shorter
list steps in doubling strides through the longer one, from where an even spread would put it, and
then halves the last stride.  The ranks found this way also give, for each token, the range of tokens
on the other side that it overlaps.

How many documents hold a pair of ids is counted over the whole corpus.  Documents are taken in blocks:
a block lists its different pairs once, and only these lists are shuffled and counted, not the links.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sondekit.llm.common import cut
from sondekit.llm.tokens import default_tokenizer, encode_plain, load_encoding
from sondekit.sources.tables import read_table

# Characters of text whose links are held together; a longer text is a block of its own.
BLOCK_CHARS = 4_000_000
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def default_pieces() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=2)
def load_pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The model in a SentencePiece file and the bytes that each of its ids stands for."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes.fromhex(m[1]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]


@lru_cache(maxsize=2)
def token_sizes(tokenizer: str) -> np.ndarray:
    """How many bytes each id of a byte-level BPE file stands for."""
    encoding = load_encoding(tokenizer)
    sizes = np.zeros(encoding.n_vocab, np.int64)
    for token in encoding.token_byte_values():
        sizes[encoding.encode_single_token(token)] = len(token)
    return sizes


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short`` the place of the first value of ``long`` that is not below it; both ascend."""
    low = np.arange(len(short)) * len(long) // max(len(short), 1)
    high, stride = low.copy(), 1
    down, up = np.arange(len(short)), np.arange(len(short))
    while len(down) or len(up):
        # A value lies after ``low - 1`` and not after ``high``.
        down = down[(low[down] > 0) & (long[np.maximum(low[down] - 1, 0)] >= short[down])]
        low[down] = np.maximum(low[down] - stride, 0)
        up = up[(high[up] < len(long)) & (long[np.minimum(high[up], len(long) - 1)] < short[up])]
        high[up] = np.minimum(high[up] + stride, len(long))
        stride *= 2
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        before = long[middle] < short[open_]
        low[open_] = np.where(before, middle + 1, low[open_])
        high[open_] = np.where(before, high[open_], middle)
    return low


def overlaps(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From the ends of two token lists of one text: the first and the last token of ``long`` that each
    token of ``short`` overlaps, and whether both end where the latter does."""
    rank = gallop(short, long)
    common = long[rank] == short
    first = np.concatenate([[0], (rank + common)[:-1]])
    return first, rank, common


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping tokens as places in both lists, and for either list which tokens end a group."""
    swap = len(a_ends) > len(b_ends)
    short, long = (b_ends, a_ends) if swap else (a_ends, b_ends)
    first, last, common = overlaps(short, long)
    times = last - first + 1
    near = np.repeat(np.arange(len(short)), times)
    far = np.arange(len(near)) - np.repeat(np.cumsum(times) - times - first, times)
    closes = np.zeros(len(long), bool)
    closes[last[common]] = True
    return (far, near, closes, common) if swap else (near, far, common, closes)


@lru_cache(maxsize=4)
def marked_numbers(count: int, mark: str) -> np.ndarray:
    """The numbers below ``count`` as text, each with ``mark`` behind it."""
    return np.array([f"{i}{mark}" for i in range(count)], object)


def written_groups(a: np.ndarray, b: np.ndarray, a_closes: np.ndarray, b_closes: np.ndarray, vocabulary: int) -> str:
    """The ids of each group as ``a1,a2|b1;a3|b2,b3``; all ids are below ``vocabulary``."""
    out = np.empty(len(a) + len(b), object)
    a_after, b_after = np.flatnonzero(a_closes) + 1, np.concatenate([[0], np.flatnonzero(b_closes) + 1])
    for ids, closes, before, end in ((a, a_closes, b_after, "|"), (b, b_closes, a_after, ";")):
        place = np.arange(len(ids)) + before[np.cumsum(closes) - closes]
        out[place] = marked_numbers(vocabulary, ",")[ids]
        out[place[closes]] = marked_numbers(vocabulary, end)[ids[closes]]
    return "".join(out.tolist())[:-1]


LINKED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
          "places array<int>, times array<int>, pairs array<long>, docs array<long>")
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, kind))


def _linker(tokenizer: str, pieces: str, digest: bool):
    """A function from batches of documents to their linked ids, with one more row for the different pairs of a block."""

    def link(texts: list[str]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        encoding, (model, b_bytes) = load_encoding(tokenizer), load_pieces(pieces)
        a_sizes, b_sizes = token_sizes(tokenizer), np.array(list(map(len, b_bytes)))
        vocabulary = max(encoding.n_vocab, len(b_bytes))
        rows, linked, of = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row, text in enumerate(texts):
            raw = f" {text}".encode("utf-8", "replace")
            a, b = (encode_plain(encoding, f" {text}"), model.encode(text)) if text else ([], [])
            if not text or encoding.decode_bytes(a) != raw or b"".join(map(b_bytes.__getitem__, b)) != raw:
                rows.append((0, 0, 0, 0, ""))
                continue
            a, b = np.array(a, np.int64), np.array(b, np.int64)
            at_a, at_b, a_closes, b_closes = align(np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b]))
            groups = written_groups(a, b, a_closes, b_closes, vocabulary)
            rows.append((len(a), len(b), int(a_closes.sum()), len(at_a),
                         hashlib.sha256(groups.encode()).hexdigest() if digest else groups))
            linked.append(a[at_a] << 32 | b[at_b])
            of.append(np.full(len(at_a), row))
        return rows, np.concatenate(linked), np.concatenate(of)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, number = [field.split()[0] for field in LINKED.split(", ")], TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = ["" if t is None else t for t in batch["text"].to_pylist()]
            cuts = np.cumsum([len(t) for t in texts]) // BLOCK_CHARS
            starts = [0, *(np.flatnonzero(np.diff(cuts)) + 1), len(texts)]
            for start, end in zip(starts, starts[1:]):
                rows, linked, of = link(texts[start:end])
                pairs, place = np.unique(linked, return_inverse=True)
                own, times = np.unique(of * max(len(pairs), 1) + place, return_counts=True)
                of, place = np.divmod(own, max(len(pairs), 1))
                # The documents' rows, then the block's own.
                n, sizes = end - start, np.append(np.bincount(of, minlength=end - start), 0)
                none = np.append(np.zeros(n, np.int64), len(pairs))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n + 1, number)), pa.concat_arrays([batch["doc_id"][start:end], pa.nulls(1, pa.int64())]),
                    *(pa.array([*column, None]) for column in zip(*rows)),
                    _lists(place, sizes, pa.int32()), _lists(times, sizes, pa.int32()), _lists(pairs, none, pa.int64()),
                    _lists(np.bincount(place, minlength=len(pairs)), none, pa.int64())], names)
                number += 1

    return blocks


def _with_counts(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """A block's documents with the corpus-wide counts of their links added up."""
    counts = counts.sort_by("pair")
    places, times = documents["places"].combine_chunks(), documents["times"].combine_chunks()
    at, often = places.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[places.offsets.to_numpy() - places.offsets[0].as_py()])
    sums = {"n_best": total(often * counts["best"].to_numpy()[at]), "count_sum": total(often * counts["n"].to_numpy()[at])}
    columns = [field.split()[0] for field in ALIGNED.split(", ")]
    return pa.table({name: sums[name] if name in sums else documents[name] for name in columns})


def align_tokens(documents: DataFrame, tokenizer: str, pieces: str, digest: bool = False) -> DataFrame:
    """``doc_id`` of every document with its tokens lined up: the columns of ``ALIGNED``.

    ``tokenizer`` is a byte-level BPE file, which is given a space and the text; ``pieces`` a SentencePiece model,
    which adds the space itself.  ``n_links`` counts overlapping tokens, ``count_sum`` adds up how many documents
    hold each link's pair of ids, and ``n_best`` counts the links whose pair is the most common one of its first
    id.  ``groups`` lists the ids of each group, or is their SHA-256 if ``digest``.  A text that is null, empty
    or not given back byte for byte by both tokenizers has no tokens: zeros and an empty string.  Repeated rows
    are documents of their own.
    """
    given = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    linked = cut(given.mapInArrow(_linker(tokenizer, pieces, digest), LINKED))
    listed = linked.where(F.col("n_a").isNull()).select("block", F.inline(F.arrays_zip("pairs", "docs"))).withColumnRenamed("pairs", "pair")
    first_id = Window.partitionBy(F.shiftright("pair", 32))
    counts = (listed.groupBy("pair").agg(F.sum("docs").alias("n"))
              .withColumn("best", (F.col("n") == F.max("n").over(first_id)).cast("long")))
    rows = linked.where(F.col("n_a").isNotNull()).drop("pairs", "docs")
    counted = listed.join(counts, "pair").select(F.col("block").alias("of"), "pair", "n", "best")
    return rows.groupBy("block").cogroup(counted.groupBy("of")).applyInArrow(_with_counts, ALIGNED)


def run_token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document under the two tokenizers in ``TOKENIZER_DIR``, its groups as a digest."""
    documents = read_table(spark, base_dir, "documents")
    return (align_tokens(documents, default_tokenizer(), default_pieces(), digest=True)
            .withColumnRenamed("groups", "groups_sha256"))

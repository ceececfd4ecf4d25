"""Near-duplicate documents by SimHash, compared around the anchors of a covering code.

Two fingerprints that differ in at most ``distance`` bits differ in at most ``reach`` bits of one of a
few blocks.  The code words of a Hamming code are the anchors of a block: every value has one within
one bit.  A fingerprint is stored at its nearest anchor and sent to all anchors within one bit plus
``reach``, so each close pair meets at an anchor, and only what meets there is compared.

Where too many fingerprints share an anchor, as in a family of thousands of slightly changed copies,
pairs are not enumerated.  There every 64-bit value is an anchor and fingerprints go to all values
within half the distance: those that meet are close by construction, and a chain through them links
them all.  Only different fingerprints are compared; equal ones are grouped first.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sondekit.llm.common import cut, free_name
from sondekit.llm.components import connected_components
from sondekit.sources.tables import read_table

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
# Fingerprints stored at one anchor up to which those that meet there are compared one by one.
CROWD = 256


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint: a bit is set if more than half of the shingles' hashes have it.

    A-Z are lower-cased and words end at ASCII white space.  Shorter texts have one shingle; a text without words gives 0.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", max(1, len(parts) - words + 1))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; a null text counts as empty."""
    @F.pandas_udf("long")
    def made(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts.fillna("")], dtype="int64")

    return documents.select("doc_id", made(F.col("text").cast("string")).alias("fingerprint"))


def _syndromes(width: int) -> tuple[int, list[int]]:
    """The largest Hamming code that fits a block: number of check bits, and the syndrome of each bit of the block."""
    checks = (width + 1).bit_length() - 1
    return checks, [i + 1 if i + 1 < 1 << checks else 0 for i in range(width)]


def anchors_near(value: Column, width: int, within: int) -> Column:
    """All anchors of a block's value that differ from it in at most ``within`` bits."""
    checks, syndromes = _syndromes(width)
    flips: list[list[int]] = [[] for _ in range(1 << checks)]
    for n in range(within + 1):
        for bits in combinations(range(width), n):
            syndrome = 0
            for b in bits:
                syndrome ^= syndromes[b]
            flips[syndrome].append(sum(1 << b for b in bits))
    own = F.lit(0)
    for c in range(checks):
        checked = sum(1 << b for b, s in enumerate(syndromes) if s >> c & 1)
        own = own + F.bit_count(value.bitwiseAND(F.lit(checked))) % 2 * (1 << c)
    choices = F.array(*(F.array(*map(F.lit, f)) for f in flips))
    return F.transform(F.element_at(choices, own.cast("int") + 1), lambda flip: value.bitwiseXOR(flip.cast("long")))


def block_count(fingerprints: int, distance: int, crowd: int = CROWD) -> int:
    """In how many blocks to cut fingerprints: narrow blocks have few anchors in reach, wide ones room for more fingerprints.

    The most blocks whose anchors would stay half empty with evenly spread fingerprints; never fewer than two."""
    for blocks in range(max(2, distance // 2 + 1), 2, -1):
        width = 64 // blocks
        if fingerprints <= (crowd // 2) << width - _syndromes(width)[0]:
            return blocks
    return 2


def at_anchors(known: DataFrame, distance: int, home: bool, blocks: int) -> DataFrame:
    """``fingerprint`` at each ``cell``, a block with an anchor: the nearest one if ``home``, else all in reach."""
    cells, start = [], 0

    def cell(block: int):
        return lambda anchor: anchor * blocks + block

    for block in range(blocks):
        width = (64 - start) // (blocks - block)
        value = F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << width) - 1))
        near = anchors_near(value, width, 1 if home else 1 + distance // blocks)
        cells.append(F.transform(F.slice(near, 1, 1) if home else near, cell(block)))
        start += width
    return known.select(F.explode(F.concat(*cells)).alias("cell"), "fingerprint")


def crowd_links(crowded: DataFrame, distance: int) -> DataFrame:
    """Links that join all of these fingerprints that are within ``distance`` of each other, by way of a value between.

    At most as many fingerprints meet at a value as there are values within half the distance."""
    # For an odd distance one side goes a bit further, so what meets is compared again.
    between = [sum(1 << b for b in bits) for n in range((distance + 1) // 2 + 1) for bits in combinations(range(64), n)]
    signed = np.array(between, np.uint64).view(np.int64)
    met = (crowded.select("fingerprint", F.explode(F.lit(signed)).alias("flip"))
           .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")))
    earlier = F.lag("fingerprint").over(Window.partitionBy("value").orderBy("fingerprint"))
    return met.select(F.col("fingerprint").alias("a"), earlier.alias("b")).where("b is not null").distinct()


def links(known: DataFrame, distance: int = DISTANCE, crowd: int = CROWD, blocks: int | None = None) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints that connect all those within ``distance`` bits of each other.

    ``known`` has one row for each ``fingerprint``.  ``distance`` must be even."""
    if distance % 2:
        raise ValueError("the bit distance must be even")
    blocks = blocks or block_count(known.count(), distance, crowd)
    stored, sent = at_anchors(known, distance, True, blocks), at_anchors(known, distance, False, blocks)
    full = cut(stored.groupBy("cell").count().where(F.col("count") > crowd).select("cell"))
    close = F.bit_count(F.col("s.fingerprint").bitwiseXOR(F.col("o.fingerprint"))) <= distance
    pairs = (sent.alias("s").join(stored.join(full, "cell", "left_anti").alias("o"),
                                  (F.col("s.cell") == F.col("o.cell")) & (F.col("s.fingerprint") > F.col("o.fingerprint")) & close)
             .select(F.col("s.fingerprint").alias("a"), F.col("o.fingerprint").alias("b")))
    crowded = sent.join(full, "cell", "left_semi").select("fingerprint").distinct()
    return pairs.union(crowd_links(crowded, distance))


def group_near(documents: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links, for every row.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Texts without words share fingerprint 0 and are
    linked like any other.  Repeated rows stay; a null id never names a component, unless all its ids are null.
    """
    found = cut(fingerprints(documents, words))
    known = cut(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected_components(links(known.select("fingerprint"), distance))
    rooted = cut(known.join(roots, F.col("fingerprint") == F.col("node"), "left")
                 .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return found.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_first(documents: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``documents`` with one row of each group of near copies: the one with the smallest id.

    Rows that repeat an id count as copies.  A row with a null id cannot be named and stays."""
    kept = group_near(documents, words, distance).where("doc_id = component_id").select("doc_id").distinct()
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.length("text").desc_nulls_last()))
    place = free_name(documents, "place")
    named = (documents.join(kept, "doc_id", "left_semi").withColumn(place, first).where(F.col(place) == 1)
             .select(documents.columns))
    return named.union(documents.where("doc_id is null"))


def run_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near copies it belongs to."""
    return group_near(read_table(spark, base_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

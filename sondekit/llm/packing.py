"""Pack tokenised documents into training sequences of fixed length with minimum bin slack.

A document longer than a sequence fills whole sequences first; only its rest has to be
combined with others.  Rests differ in nothing but their length, so the packing is solved on
the count of each length, at most one entry per token position whatever the corpus size:
take the longest rest left, find by a bitset subset-sum which multiset of the other lengths
fills the window closest to capacity, and repeat that filling while the counts last.  Spark
then numbers the rests of each length and looks up each one's place in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondekit.llm.common import cut, number_within
from sondekit.llm.tokens import default_tokenizer, encode, load_encoding
from sondekit.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def fill_window(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum is the largest not above ``room``, as length to count.

    Bit ``s`` of ``reached`` says that some choice sums to ``s``.  Lengths are added from the
    longest down and traced back from the shortest, which spares the short ones for later.
    """
    lengths = sorted((x for x, n in counts.items() if n and x <= room), reverse=True)
    within = (1 << (room + 1)) - 1
    reached = [1]
    for length in lengths:
        sums, left, step = reached[-1], min(counts[length], room // length), 1
        while left:
            step = min(step, left)
            sums |= sums << (length * step) & within
            left, step = left - step, step * 2
        reached.append(sums)
    total, chosen = reached[-1].bit_length() - 1, {}
    for i in range(len(lengths) - 1, -1, -1):
        while not reached[i] >> total & 1:
            chosen[lengths[i]] = chosen.get(lengths[i], 0) + 1
            total -= lengths[i]
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as rows of
    (length, first piece, piece after the last, pieces a sequence, first sequence, offset).

    Every filling uses up at least one length, so there are at most ``capacity`` fillings.
    """
    left, used, rows, sequence = {x: n for x, n in counts.items() if n}, dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        filling = fill_window(left, capacity - longest)
        left[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times, offset = min(left[x] // n for x, n in filling.items()), 0
        for length, n in sorted(filling.items(), reverse=True):
            rows.append((length, used[length], used[length] + n * times, n, sequence, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
            if not left[length]:
                del left[length]
        sequence += times
    return rows


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens of each document's ids and its end token."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(encoding, text.as_py()), END_OF_DOCUMENT], dtype="<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 5,
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def pack(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text is one end
    token.  Repeated rows and null ids are packed like any other; an empty table gives no rows.
    """
    kept = cut(cut_documents(documents, tokenizer, capacity))
    counts = {r["length"]: r["count"] for r in kept.groupBy("length").count().collect()}
    plan = documents.sparkSession.createDataFrame(
        packing_plan(counts, capacity),
        "_length long, _from long, _to long, _each long, _sequence long, _offset long")
    place = F.col("_rank") - F.col("_from")
    # The plan has at most ``capacity`` fillings of some sixty lengths each, for any corpus.
    return (number_within(kept, "length", "_rank")
            .join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from"))
                  & (F.col("_rank") < F.col("_to")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("_sequence") + F.floor(place / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + place % F.col("_each") * F.col("length")).alias("offset")))


def run_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, base_dir, "documents"), default_tokenizer())

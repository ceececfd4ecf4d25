"""Document fingerprints by winnowing, with positions.

Every run of ``GRAM`` characters gets a rolling polynomial hash.  From each window of ``WINDOW``
neighbouring hashes the smallest is marked, the rightmost one on ties.  Two texts that share
``GRAM + WINDOW - 1`` characters in a row therefore share a mark, and no match shorter than
``GRAM`` characters is ever reported.  Marks keep their position, so a match can be shown.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondekit.llm.common import free_name

GRAM = 16
WINDOW = 32
BASE = 0x9E3779B97F4A7C15
POSITION = np.uint64(0xFFFFFFFF)


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """The polynomial hash, modulo 2**64, of every run of ``gram`` codes; runs are doubled, not summed one by one."""
    single = codes.astype(np.uint64) + np.uint64(1)
    hashes, length = single, 1
    for bit in bin(gram)[3:]:
        hashes = hashes[:-length] * np.uint64(pow(BASE, length, 2 ** 64)) + hashes[length:]
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(BASE) + single[length:]
            length += 1
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes >> np.uint64(32)


def marks(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """The winnowed marks of a text in order, as hash * 2**32 + position.

    A text shorter than ``gram`` has one mark for the whole of it, an empty text has none."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.uint64)
    if len(codes) < gram:
        codes = np.pad(codes, (0, gram - len(codes)))
    hashes = gram_hashes(codes, gram)
    # Positions count down, so that the rightmost of equal hashes is the smallest.
    least = hashes << np.uint64(32) | POSITION - np.arange(len(hashes), dtype=np.uint64)
    width, span = min(window, len(least)), 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    chosen = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return chosen & ~POSITION | POSITION - (chosen & POSITION)


def written(found: np.ndarray) -> str:
    """16 hexadecimal digits for each mark: eight of the hash, eight of the position."""
    return found.astype(">u8").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared marks over all different marks, positions aside; two texts without marks are alike."""
    a, b = np.unique(a >> np.uint64(32)), np.unique(b >> np.uint64(32))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) + len(b) else 1.0


def add_fingerprints(documents: DataFrame, columns: dict[str, str], pairs: dict[str, tuple[str, str]] | None = None,
                     gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``documents`` with a fingerprint of each text column and the likeness of pairs of them.

    ``columns`` maps a new column to the text column it is made from, ``pairs`` a new column to
    two text columns.  Whole texts are read; null counts as empty; equal texts have equal
    fingerprints.  Existing columns with a new column's name are replaced.
    """
    pairs = pairs or {}
    texts = list(dict.fromkeys([*columns.values(), *(c for pair in pairs.values() for c in pair)]))
    kinds = [f"f{i} string" for i in range(len(columns))] + [f"p{i} double" for i in range(len(pairs))]

    @F.arrow_udf(f"struct<{', '.join(k.replace(' ', ': ') for k in kinds)}>")
    def made(*given: pa.Array) -> pa.Array:
        rows = []
        for row in zip(*given):  # one row's texts at a time become Python strings
            found = {c: marks(t.as_py() or "", gram, window) for c, t in zip(texts, row)}
            rows.append([written(found[c]) for c in columns.values()] + [likeness(found[a], found[b]) for a, b in pairs.values()])
        types = [pa.string() if k.endswith("string") else pa.float64() for k in kinds]
        return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [()] * len(kinds), types)],
                                          [k.split()[0] for k in kinds])

    all_made = free_name(documents, "made")
    with_all = documents.withColumn(all_made, made(*(F.col(c).cast("string") for c in texts)))
    names = [*columns, *pairs]
    kept = [c for c in documents.columns if c not in names]
    return with_all.select(*kept, *(F.col(f"{all_made}.{k.split()[0]}").alias(n) for k, n in zip(kinds, names)))

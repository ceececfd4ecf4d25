"""Quality rules over documents, kept as a ledger of failure bits.

Each text is measured once and each rule is tested once on the measures; a document that breaks rule
``i`` has bit ``i`` set in ``failed``.  What a policy keeps, what it would keep without one of its rules,
and how two policies differ are then bit operations on that number: no text is read again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sondekit.llm.common import free_name
from sondekit.sources.tables import read_table

# Words in a row that count as a passage when they occur again.
PASSAGE = 8
BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
LETTER = re.compile(r"[^\W\d_]")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words",
            "n_top_word")

# A rule is true for a document that fails it.  Its place here is its bit: add new rules at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_lines > 3 AND 100 * n_dup_lines > 40 * n_lines",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "one_word": "n_words >= 20 AND 100 * n_top_word > 30 * n_words",
}

# Policies by version; a published version is never changed.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "1": tuple(RULES),
}


def repeated_words(words: np.ndarray, passage: int = PASSAGE) -> int:
    """How many words lie in a run of ``passage`` words (a power of two) that occurs twice or more.

    Runs are numbered by doubling: equal runs of two words get equal numbers, then runs of four, and so on."""
    if len(words) <= passage:
        return 0
    runs, span, counts = words.astype(np.int64), 1, None
    while span < passage:
        _, runs, counts = np.unique(runs[:-span] * (runs.max() + 1) + runs[span:], return_inverse=True, return_counts=True)
        span *= 2
    again = (counts[runs] > 1).astype(np.int64)
    edges = np.concatenate([again, np.zeros(passage, np.int64)])
    edges[passage:] -= again
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str) -> tuple[int, ...]:
    """The ``MEASURES`` of a whole text."""
    words = text.encode("utf-8", "surrogatepass").split()
    numbers: dict[bytes, int] = {}
    coded = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    often = np.bincount(coded, minlength=1)
    lettered = np.fromiter((LETTER.search(w.decode("utf-8", "surrogatepass")) is not None for w in numbers), bool, len(numbers))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(coded) if len(numbers) < len(words) else 0,
            int(often[:len(numbers)][lettered].sum()), int(often.max()))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts.fillna("")], columns=list(MEASURES), dtype="int64")


def rule_bits(names: Iterable[str]) -> int:
    """The bits of the named rules."""
    places = list(RULES)
    return sum(1 << places.index(name) for name in set(names))


def add_ledger(documents: DataFrame) -> DataFrame:
    """``documents`` with its ``MEASURES`` and ``failed``, the bits of the rules that the text breaks.

    A null text counts as empty.  Existing columns with these names are replaced.
    """
    made = free_name(documents, "measures")
    kept = [c for c in documents.columns if c not in (*MEASURES, "failed")]
    measured = (documents.withColumn(made, _measures(F.col("text").cast("string")))
                .select(*kept, *(F.col(f"{made}.{name}").alias(name) for name in MEASURES)))
    bits = [F.when(F.expr(rule), F.lit(1 << place)).otherwise(F.lit(0)) for place, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: Iterable[str], failed: str = "failed") -> Column:
    """Whether a document breaks none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(rule_bits(policy))) == 0


def ablations(ledger: DataFrame, policy: Iterable[str]) -> DataFrame:
    """For each rule of the policy: ``failing`` documents, those failing ``only_this`` rule, which would stay
    without it, and the documents ``kept`` by the whole policy.

    Documents are counted by their failure bits first, so at most one row for each pattern is shuffled.
    An empty ledger gives no rows.
    """
    names = list(dict.fromkeys(policy))
    pattern = F.col("failed").bitwiseAND(F.lit(rule_bits(names))).alias("pattern")
    patterns = ledger.groupBy(pattern).agg(F.count("*").alias("n"))
    bit = F.col("rule.bit")
    counts = [F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name) for name, condition in (
        ("failing", F.col("pattern").bitwiseAND(bit) != 0), ("only_this", F.col("pattern") == bit),
        ("kept", F.col("pattern") == 0))]
    rules = F.array(*(F.struct(F.lit(n).alias("name"), F.lit(rule_bits([n])).cast("long").alias("bit")) for n in names))
    return (patterns.withColumn("rule", F.explode(rules)).groupBy(F.col("rule.name").alias("rule")).agg(*counts))


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures, failed rules and the verdict of the newest policy for every document."""
    ledger = add_ledger(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes(POLICIES["base"])).alias("base_failed"), passes(POLICIES["1"]).alias("kept"), "failed")

"""Mix a corpus to target token shares when documents belong to domains only by degree.

Few documents carry a domain label.  A naive Bayes classifier over hashed words, counted from the
labelled ones, gives every document a probability for each domain.  Each document then gets a
nonnegative rate, how often it should occur, such that the expected tokens of every domain meet
their target: least squares by projected gradient steps.  One step needs only the domains' token
sums, which Spark adds up over all documents, and moves a rate by the document's own probabilities.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sondekit.llm.common import cut, free_name
from sondekit.sources.tables import read_table

BUCKETS = 32768
# Labelled documents whose words are counted, about; labelled tables of any size are sampled to it.
TRAINING_DOCUMENTS = 20_000
# Shares of all tokens that each domain should have.
TARGETS = {"clean": 0.97, "toxic": 0.02, "poor": 0.01}
TOLERANCE = 1e-4
# Steps without a better fit after which the best possible rates are found, even if targets are out of reach.
PATIENCE = 5

log = logging.getLogger(__name__)


def word_buckets(text: Column) -> Column:
    """A bucket for every word of a text, split at blanks and lower-cased."""
    return F.transform(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"\s+"),
                       lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int"))


def learn_domains(documents: DataFrame, labelled: DataFrame, domains: list[str],
                  size: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Log prior of each domain and log likelihood of each bucket in it, shaped (domains, BUCKETS).

    ``labelled`` has ``doc_id`` and ``domain``; rows with a null or another domain are left out.
    """
    known = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).select("doc_id", "domain")
    share = min(1.0, size / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    words = (documents.where(chosen).select("doc_id", "text").join(known.where(chosen), "doc_id")
             .select("domain", F.explode(F.array_distinct(word_buckets(F.col("text")))).alias("bucket")))
    prior, counts = np.ones(len(domains)), np.full((len(domains), BUCKETS), 0.1)
    for row in known.groupBy("domain").count().collect():
        prior[domains.index(row["domain"])] += row["count"]
    # At most one row for each domain and bucket.
    for row in words.groupBy("domain", "bucket").count().collect():
        counts[domains.index(row["domain"]), row["bucket"]] += row["count"]
    return np.log(prior / prior.sum()), np.log(counts / counts.sum(1, keepdims=True))


def posteriors(text: Column, prior: np.ndarray, likelihood: np.ndarray) -> Column:
    """The probability of each domain for a whole text, as an array."""
    def once(value: Column, use) -> Column:
        """``use(value)`` with the value computed a single time."""
        return F.transform(F.array(value), use)[0]

    def scores(buckets: Column) -> Column:
        # Relative to the first domain, whose own score is then 0.
        return F.array(F.lit(0.0), *(
            F.aggregate(buckets, F.lit(float(prior[k] - prior[0])),
                        lambda total, b: total + F.element_at(gains[k], b + 1)) for k in range(1, len(prior))))

    # One string each is the quickest way to hand over long arrays; the optimizer turns it into a constant.
    gains = [F.split(F.lit(" ".join(f"{x:.4f}" for x in row - likelihood[0])), " ").cast("array<double>") for row in likelihood]
    odds = once(F.array_distinct(word_buckets(text)), scores)
    odds = once(odds, lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
    return once(odds, lambda s: F.transform(s, lambda x: x / F.aggregate(s, F.lit(0.0), lambda a, b: a + b)))


def token_count(text: Column) -> Column:
    """Tokens of a text, about: its bytes over four, at least one."""
    return F.greatest(F.lit(1.0), F.coalesce(F.octet_length(text.cast("string")), F.lit(0)) / 4)


def rate_of(domains: Column, steps: list[list[float]]) -> Column:
    """A document's rate after these steps, from 1: each takes off the weighted domain probabilities, never below 0."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(F.lit(0.0), rate - sum((domains[k] * F.lit(c) for k, c in enumerate(step)), F.lit(0.0)))
    return rate


def fit_rates(scored: DataFrame, shares: list[float], whole: int, capped: tuple[int, ...] = ()) -> list[list[float]]:
    """Steps after which the expected tokens of the domains stand as ``shares``, with domain ``whole`` as large as it is.

    ``scored`` has ``tokens`` and ``domains``, and should be cheap to read again.  Errors are measured against
    a domain's tokens at rate 1, which makes 1 the right step length.  A domain without tokens is left out.
    ``capped`` domains get no more tokens than they have, even where their share asks for more.  Where no rates meet
    the targets, as with domains that cannot be told apart, the best fit is kept and the rest of the error logged.
    """
    def expected(steps: list[list[float]]) -> np.ndarray:
        taken = F.col("tokens") * rate_of(F.col("domains"), steps)
        row = scored.agg(*(F.sum(taken * F.col("domains")[k]) for k in range(len(shares)))).first()
        return np.array([x or 0.0 for x in row])

    first = now = expected([])
    held = first > 1e-9 * first.sum()
    if not held[whole]:
        return []
    wanted, steps = np.array(shares) / shares[whole] * first[whole], []
    for k in capped:
        wanted[k] = min(wanted[k], first[k])
    off = lambda tokens: np.abs(tokens - wanted)[held].sum() / wanted.sum()
    least, kept = off(now), 0
    while least > TOLERANCE and len(steps) < kept + PATIENCE:
        steps.append(np.where(held, (now - wanted) / np.where(held, first, 1), 0).tolist())
        now = expected(steps)
        if off(now) < 0.999 * least:
            least, kept = off(now), len(steps)
    if least > TOLERANCE:
        log.warning("no rates meet the targets: %.3g of all tokens stay in the wrong domain", least)
    return steps[:kept]


def mixing_columns(documents: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS,
                   whole: str = "clean", capped: tuple[str, ...] = ()) -> tuple[DataFrame, list[list[float]], Column]:
    """The scored documents (``doc_id``, ``tokens``, ``domains``), the fitted steps, and the domains of a ``text`` column."""
    names = list(targets)
    domains = posteriors(F.col("text"), *learn_domains(documents, labelled, names))
    scored = cut(documents.select("doc_id", token_count(F.col("text")).alias("tokens"), domains.alias("domains")))
    return scored, fit_rates(scored, list(targets.values()), names.index(whole), tuple(map(names.index, capped))), domains


def copies(rate: Column) -> Column:
    """A whole number of copies whose mean over documents is the rate; it depends on the document's id alone."""
    return F.floor(rate + F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000).cast("int")


def rate_documents(documents: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS,
                   whole: str = "clean") -> DataFrame:
    """``doc_id``, ``tokens``, a probability for each domain, ``rate`` and ``copies`` of every row.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text counts one token and gets the
    domains of a text without known words.  Repeated rows are rated alike.  Without labels all domains are equally likely.
    """
    scored, steps, _ = mixing_columns(documents, labelled, targets, whole)
    rate = rate_of(F.col("domains"), steps)
    return scored.select("doc_id", "tokens", *(F.col("domains")[k].alias(name) for k, name in enumerate(targets)),
                         rate.alias("rate"), copies(rate).alias("copies"))


def mix(documents: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS, whole: str = "clean",
        capped: tuple[str, ...] = ()) -> DataFrame:
    """``documents`` with each row as often as its rate says, in the same columns.

    A domain in ``capped`` may shrink to its target but is never repeated to reach it."""
    _, steps, domains = mixing_columns(documents, labelled, targets, whole, capped)
    own, copy = free_name(documents, "domains"), free_name(documents, "copy")
    times = copies(rate_of(F.col(own), steps))
    return (documents.withColumn(own, domains).withColumn(copy, F.explode(F.sequence(F.lit(0), times)))
            .where(F.col(copy) > 0).select(documents.columns))


def label_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic, else clean or poor by its quality."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")
                         .when(F.col("quality") == 0, "poor").alias("domain"))


def run_mixing(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document should occur for the corpus to be nearly all clean text."""
    return rate_documents(read_table(spark, base_dir, "documents"), label_domains(read_table(spark, base_dir, "labels")))

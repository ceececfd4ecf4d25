"""Document quality from its passages: attention-based multiple-instance learning.

Labels exist for whole documents, while what makes a text bad may sit in a few passages.  Every
passage is encoded from its hashed character trigrams; a gated attention layer, learned from the
document labels alone, weighs the passages; the weighted sum of their encodings gives the score.
Encoding and scoring run on whole texts in Spark tasks.  The weights are fitted on the driver to
a bounded sample of labelled documents and their passages, of which only trigram counts are collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sondekit.llm.common import free_name
from sondekit.sources.tables import read_table

PASSAGE_CHARS = 512
BUCKETS = 512
HIDDEN = 24
ATTENTION = 16
# Labelled documents that the weights are fitted to, about; labelled tables of any size are sampled to it.
TRAINING_DOCUMENTS = 8000
# Passages of a labelled document that the weights are fitted to; of a longer one, as many evenly spread ones.
TRAINING_PASSAGES = 64
EPOCHS = 12
ACCEPTED = 0.3
# Characters encoded together, to bound a task's memory.
CHARS_AT_ONCE = 500_000


def passage_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram counts of each passage, as uint8 of 8 times their root, and each text's number of passages.

    An empty text has one passage without trigrams.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    passages = np.maximum(1, -(-lengths // PASSAGE_CHARS))
    starts, first = np.cumsum(lengths) - lengths, np.cumsum(passages) - passages
    counts = np.zeros((passages.sum(), BUCKETS), np.float32)
    if len(codes):
        at = np.arange(len(codes)) - np.repeat(starts, lengths)
        left = np.repeat(lengths, lengths) - at
        # Behind the end of a text stands 0, whatever text comes next.
        next_codes = np.where(left > 1, np.roll(codes, -1), np.uint32(0))
        third = np.where(left > 2, np.roll(codes, -2), np.uint32(0))
        hashed = codes * np.uint32(2654435761) ^ next_codes * np.uint32(2246822519) ^ third * np.uint32(3266489917)
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(739982445)
        cell = (np.repeat(first, lengths) + at // PASSAGE_CHARS) * BUCKETS + (hashed >> np.uint32(23)).astype(np.int64)
        counts = np.bincount(cell, minlength=counts.size).reshape(counts.shape).astype(np.float32)
    return np.minimum(255, np.sqrt(counts) * 8).astype(np.uint8), passages


@dataclass
class PassageModel:
    """Weights by name; ``prior`` is the score where there was nothing to learn from."""

    weights: dict[str, np.ndarray] | None
    prior: float = 0.5

    @staticmethod
    def inputs(counts: np.ndarray) -> np.ndarray:
        """Counts at unit length, with a last column that says how many different trigrams there are."""
        x = counts.astype(np.float32) / 8
        norm = np.sqrt((x * x).sum(1, keepdims=True))
        return np.hstack([x / np.maximum(norm, 1), (x > 0).mean(1, keepdims=True), norm / 24])

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for documents whose passages begin at rows ``first`` of ``x``."""
        w = self.weights
        sizes = np.diff(np.append(first, len(x)))
        h = np.tanh(x @ w["encode"] + w["encode_0"])
        view, gate = np.tanh(h @ w["view"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        logit = (view * gate) @ w["attend"]
        share = np.exp(logit - np.repeat(np.maximum.reduceat(logit, first), sizes))
        share /= np.repeat(np.add.reduceat(share, first), sizes)
        pooled = np.add.reduceat(share[:, None] * h, first, axis=0)
        score = 1 / (1 + np.exp(-(pooled @ w["score"] + w["score_0"])))
        return {"sizes": sizes, "h": h, "view": view, "gate": gate, "share": share, "pooled": pooled, "score": score}

    def scores(self, texts: list[str]) -> np.ndarray:
        if self.weights is None:
            return np.full(len(texts), self.prior)
        out, at = [], 0
        while at < len(texts):
            end, chars = at + 1, len(texts[at])
            while end < len(texts) and chars + len(texts[end]) <= CHARS_AT_ONCE:
                chars, end = chars + len(texts[end]), end + 1
            counts, passages = passage_counts(texts[at:end])
            out.append(self.forward(self.inputs(counts), np.cumsum(passages) - passages)["score"])
            at = end
        return np.concatenate(out) if out else np.zeros(0)


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> PassageModel:
    """Weights fitted to documents, each an array of passage counts, and their 0/1 labels."""
    if len(set(labels.tolist())) < 2:
        return PassageModel(None, float((labels.sum() + 1) / (len(labels) + 2)))
    rng = np.random.default_rng(seed)
    shapes = {"encode": (BUCKETS + 2, HIDDEN), "encode_0": (HIDDEN,), "view": (HIDDEN, ATTENTION),
              "gate": (HIDDEN, ATTENTION), "attend": (ATTENTION,), "score": (HIDDEN,), "score_0": ()}
    model = PassageModel({k: np.asarray(rng.normal(0, (s[0] if s else 1) ** -0.5, s) * (not k.endswith("_0")), np.float32)
                          for k, s in shapes.items()})
    w = model.weights
    mean, spread, step, batch = ({k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0, 32)
    for _ in range(max(epochs, -(-1500 * batch // len(bags)))):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            x = model.inputs(np.concatenate([bags[i] for i in chosen]))
            first = np.cumsum([0, *(len(bags[i]) for i in chosen[:-1])])
            f = model.forward(x, first)
            wide = lambda v: np.repeat(v, f["sizes"], axis=0)
            d_score = ((f["score"] - labels[chosen]) / len(chosen)).astype(np.float32)
            d_pooled = wide(d_score[:, None] * w["score"])
            pull = (d_pooled * f["h"]).sum(1)
            d_logit = f["share"] * (pull - wide(np.add.reduceat(f["share"] * pull, first)))
            d_both = d_logit[:, None] * w["attend"]
            d_view = d_both * f["gate"] * (1 - f["view"] ** 2)
            d_gate = d_both * f["view"] * f["gate"] * (1 - f["gate"])
            d_h = (f["share"][:, None] * d_pooled + d_view @ w["view"].T + d_gate @ w["gate"].T) * (1 - f["h"] ** 2)
            slopes = {"encode": x.T @ d_h, "encode_0": d_h.sum(0), "view": f["h"].T @ d_view, "gate": f["h"].T @ d_gate,
                      "attend": (f["view"] * f["gate"]).T @ d_logit, "score": f["pooled"].T @ d_score, "score_0": d_score.sum()}
            step += 1
            for k, slope in slopes.items():  # Adam
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                spread[k] = 0.999 * spread[k] + 0.001 * slope ** 2
                w[k] = (w[k] - 0.004 * mean[k] / (1 - 0.9 ** step)
                        / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def train(documents: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> PassageModel:
    """A model of ``labels`` (``doc_id``, ``quality`` 0 or 1), fitted to about ``size`` of the labelled documents.

    Labels that are null or neither 0 nor 1 are left out.  With one kind of label only, every
    document scores that label's smoothed share.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    share = min(1.0, size / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, quality in zip(batch.column(0), batch.column(1).to_pylist()):
                counts, _ = passage_counts([text.as_py() or ""])
                counts = counts[::-(-len(counts) // TRAINING_PASSAGES)]
                yield pa.RecordBatch.from_pydict({"counts": [counts.tobytes()], "quality": [quality]})

    rows = (documents.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
            .select("text", F.col("quality").cast("long").alias("quality"))
            .mapInArrow(bags, "counts binary, quality long").limit(2 * size).collect())
    rows.sort(key=lambda r: bytes(r["counts"]))  # the same order whichever task ends first
    return fit([np.frombuffer(r["counts"], np.uint8).reshape(-1, BUCKETS) for r in rows],
               np.array([r["quality"] for r in rows], np.float32))


def score_documents(documents: DataFrame, model: PassageModel, into: str = "score") -> DataFrame:
    """``documents`` with each whole text's score from 0 to 1 in column ``into``, which replaces one of that name.

    A null text scores like an empty one."""
    @F.pandas_udf("double")
    def scored(texts):
        import pandas as pd
        return pd.Series(model.scores(texts.fillna("").tolist()), dtype="float64")

    return documents.withColumn(into, scored(F.col("text").cast("string")))


def keep_accepted(documents: DataFrame, model: PassageModel, least: float = ACCEPTED) -> DataFrame:
    """The ``documents`` that score ``least`` or more, in the same columns."""
    score = free_name(documents, "score")
    return score_documents(documents, model, score).where(F.col(score) >= least).select(documents.columns)


def held_out() -> Column:
    """One document in five, by its id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def run_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, from labels outside the held-out fifth."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train(documents, read_table(spark, base_dir, "labels").where(~held_out()))
    return score_documents(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))

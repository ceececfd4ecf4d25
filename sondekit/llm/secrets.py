"""Find credentials in text: fixed patterns, and a small convolutional network for what they miss.

Three patterns always count.  Beside them, every long run of key-like characters that mixes letters
and digits is a candidate.  A character-level convolutional network reads the candidate with the
text around it.  It learns keys from what the patterns find, shown without the keyword before them,
and harmless runs from host names, paths and numbered words.  Its scores are calibrated on
findings it did not see, and the threshold is the highest that still keeps a set recall there.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sondekit.sources.tables import read_table

# The kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
ASSIGNED_CHARS = 8
# Host names, paths and words with numbers: every part between signs is a word, a number, or a word and a short number.
HARMLESS = re.compile(r"[+/_.=-]*(?:(?:[A-Za-z]{1,20}\d{0,4}|\d{1,8}[a-z]{0,2})(?:[+/_.=-]+|$))+")

# What the network reads: the end of the text before the candidate, the whole candidate, and the text after it.
# A short candidate is filled up to ``INSIDE`` characters; of a longer one, training shows that many.
BEFORE, INSIDE, AFTER = 24, 40, 8
WIDTH = BEFORE + INSIDE + AFTER
# Characters read at once, to bound memory.
CHARS_AT_ONCE = 150_000
ALPHABET, FILTERS, REACH = 48, 16, 5
# Documents searched for findings to learn from, and findings learned from, about.
TRAINING_DOCUMENTS = 40_000
TRAINING_FINDINGS = 6_000
RECALL = 0.98


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns, by start and then in the order of ``KINDS``."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Long runs of key-like characters with both a letter and a digit."""
    return [m.span() for m in CANDIDATE.finditer(text)
            if not (run := m[0]).isalpha() and any(c.isdigit() for c in run) and any(c.isalpha() for c in run)]


def window(text: str, start: int, end: int, longest: int | None = None) -> str:
    """The candidate in its surroundings, ``WIDTH`` characters or more; ``longest`` cuts off the end of a candidate."""
    return (text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[start:end][:longest].ljust(INSIDE, "\0")
            + text[end:end + AFTER].ljust(AFTER, "\0"))


def char_classes(windows: list[str]) -> np.ndarray:
    """A class for each character of windows of equal length: letters by case-folded letter, digits, signs."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(windows), -1)
    table = np.zeros(128, np.int64)
    for c in range(1, 128):
        sign = chr(c)
        table[c] = (1 + ord(sign.lower()) - ord("a") if sign.isalpha() else 27 if sign.isdigit() else 28 if sign.isspace()
                    else 29 + "\"'=:+/_.-@,;()[]{}".find(sign) + 1)
    return np.where(codes < 128, table[np.minimum(codes, 127)], ALPHABET - 1)


@dataclass
class SecretModel:
    """Filter weights for every place and class, the output layer, the calibration line and the threshold."""

    filters: np.ndarray
    filters_0: np.ndarray
    out: np.ndarray
    out_0: float
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def layers(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest activation of each filter within each of the three parts, where it stands, and the raw score."""
        steps = classes.shape[1] - REACH + 1
        seen = self.filters_0 + sum(self.filters[r][classes[:, r:r + steps]] for r in range(REACH))
        behind = steps + REACH - 1 - AFTER - 2
        parts = (slice(0, BEFORE - 2), slice(BEFORE - 2, behind), slice(behind, steps))
        where = np.stack([p.start + seen[:, p].argmax(1) for p in parts], 1)
        top = np.maximum(np.take_along_axis(seen, where.reshape(len(seen), -1, FILTERS), 1), 0)
        return top, where, top.reshape(len(seen), -1) @ self.out + self.out_0

    def raw_score(self, text: str) -> float:
        """The raw score of one long window: the filters slide over it piece by piece, and the largest activations count."""
        last, found = len(text) - AFTER, []
        for start in range(BEFORE, last, CHARS_AT_ONCE):
            # With its surroundings, a piece has its filters' places right behind those of the piece before.
            found.append(self.layers(char_classes([text[start - BEFORE:min(start + CHARS_AT_ONCE, last) + AFTER]]))[0][0])
        top = np.stack([found[0][0], np.max([f[1] for f in found], axis=0), found[-1][2]])
        return float(top.ravel() @ self.out + self.out_0)

    def scores(self, windows: list[str]) -> np.ndarray:
        """Calibrated probability that each candidate is a secret."""
        raw, by_length = np.zeros(len(windows)), {}
        for i, text in enumerate(windows):
            by_length.setdefault(len(text), []).append(i)
        for length, places in by_length.items():
            step = CHARS_AT_ONCE // length
            for at in range(0, len(places), step) if step else ():
                raw[places[at:at + step]] = self.layers(char_classes([windows[i] for i in places[at:at + step]]))[2]
            if not step:
                raw[places] = [self.raw_score(windows[i]) for i in places]
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.shift, -50, 50)))


def fit(windows: list[str], verdicts: np.ndarray, recall: float = RECALL, seed: int = 3) -> SecretModel | None:
    """A network fitted to four fifths of the findings; the rest sets calibration and threshold.

    None without at least ten findings of either verdict."""
    if min(verdicts.sum(), len(verdicts) - verdicts.sum()) < 10:
        return None
    rng = np.random.default_rng(seed)
    classes, test = char_classes(windows), np.zeros(len(windows), bool)
    for verdict in (0, 1):
        test[rng.permutation(np.flatnonzero(verdicts == verdict))[::5]] = True
    model = SecretModel(rng.normal(0, 0.2, (REACH, ALPHABET, FILTERS)), np.zeros(FILTERS),
                        rng.normal(0, 0.2, 3 * FILTERS), 0.0)
    learn = [np.flatnonzero(~test & (verdicts == v)) for v in (0, 1)]
    rate, history = 0.01, {}
    for step in range(1, 401):
        chosen = np.concatenate([rng.choice(x, 32) for x in learn])  # as many of either verdict
        top, where, raw = model.layers(classes[chosen])
        error = (1 / (1 + np.exp(-np.clip(raw, -50, 50))) - verdicts[chosen]) / len(chosen)
        back = (error[:, None] * model.out).reshape(top.shape) * (top > 0)
        filters = np.zeros_like(model.filters)
        for r in range(REACH):
            seen = np.take_along_axis(classes[chosen], where.reshape(len(chosen), -1) + r, 1).reshape(top.shape)
            np.add.at(filters[r], (seen, np.arange(FILTERS)), back)
        slopes = {"filters": filters, "filters_0": back.sum((0, 1)), "out": top.reshape(len(chosen), -1).T @ error,
                  "out_0": error.sum()}
        for name, slope in slopes.items():  # Adam
            mean, spread = history.get(name, (0, 0))
            mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
            history[name] = mean, spread
            setattr(model, name, getattr(model, name) - rate * mean / (1 - 0.9 ** step)
                    / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8))
    raw, truth = model.layers(classes[test])[2], verdicts[test]
    for _ in range(200):  # Platt's line, with his smoothed targets
        target = np.where(truth == 1, (truth.sum() + 1) / (truth.sum() + 2), 1 / (len(truth) - truth.sum() + 2))
        error = 1 / (1 + np.exp(-np.clip(model.slope * raw + model.shift, -50, 50))) - target
        model.slope -= 0.5 * (error * raw).mean() / (1 + (raw * raw).mean())
        model.shift -= 0.5 * error.mean()
    secret = np.sort(model.scores([w for w, t, v in zip(windows, test, verdicts) if t and v]))
    model.threshold = float(secret[int(len(secret) * (1 - recall))])
    return model


def in_all_letters(key: str) -> str:
    """A key of the same length and signs from all letters and digits, always the same one for a key."""
    chosen = random.Random(key)
    return "".join(chosen.choice(string.ascii_letters + string.digits) if c.isalnum() else c for c in key)


def verdicts(text: str) -> list[tuple[str, int]]:
    """Windows of a text to learn from, with 1 for a secret and 0 for a harmless run; all other candidates are left out.

    A secret is shown without its keyword, as keys with one are found anyway, and once more in all letters, as many
    known keys are hexadecimal and others are not."""
    known, rows, done = pattern_spans(text), [], 0
    for start, end, kind in known:
        if start >= done:
            value = ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end]
            if candidates(value) == [(0, len(value))] and not HARMLESS.fullmatch(value):
                end += kind == "assign" and text.startswith(('"', "'"), end)  # the opening quote goes with the keyword
                before, after = text[max(0, start - BEFORE):start], text[end:end + AFTER]
                rows += [(window(before + key + after, len(before), len(before) + len(key), INSIDE), 1)
                         for key in (value, in_all_letters(value))]
        done = max(done, end)
    return rows + [(window(text, a, b, INSIDE), 0) for a, b in candidates(text)
                   if HARMLESS.fullmatch(text, a, b) and not any(x < b and a < y for x, y, _ in known)]


def findings(documents: DataFrame) -> DataFrame:
    """What whole texts give to learn from: ``window`` and ``secret``, 1 for a secret and 0 for a harmless run."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in filter(None, batch.column(0).to_pylist()):
                rows += verdicts(text)
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.int64())], names=["window", "secret"])

    return documents.select(F.col("text").cast("string")).mapInArrow(found, "window string, secret long")


def train(labelled: DataFrame, size: int = TRAINING_FINDINGS) -> SecretModel | None:
    """A model of findings with verdicts (``window``, ``secret``), at most ``size`` of either verdict."""
    order = F.xxhash64("window")
    rows = [r for verdict in (0, 1) for r in
            labelled.where(F.col("secret") == verdict).distinct().orderBy(order, "window").limit(size).collect()]
    return fit([r["window"] for r in rows], np.array([r["secret"] for r in rows], np.int64)) if rows else None


def all_spans(text: str, model: SecretModel | None) -> list[tuple[int, int, str]]:
    """The fixed patterns' spans, and the candidates that the model accepts unless a pattern's span holds them whole."""
    spans = pattern_spans(text)
    if model:
        runs = [(a, b) for a, b in candidates(text) if not any(x <= a and b <= y for x, y, _ in spans)]
        scores = model.scores([window(text, a, b) for a, b in runs])
        spans += [(a, b, "model") for (a, b), s in zip(runs, scores) if s >= model.threshold]
        spans.sort(key=lambda x: (x[0], KINDS.index(x[2])))
    return spans


def find_secrets(documents: DataFrame, model: SecretModel | None, into: str = "secrets") -> DataFrame:
    """``documents`` with an array column ``into`` of (start, end, kind) in code points, end exclusive.

    The whole text is searched; a null or empty text has none.  A column named ``into`` is replaced."""
    @F.pandas_udf("array<struct<start:long,end:long,kind:string>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in all_spans(t or "", model)]
                          for t in texts.astype(object).where(texts.notna(), None)], dtype=object)

    return documents.withColumn(into, found(F.col("text").cast("string")))


def redact(documents: DataFrame, model: SecretModel | None, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with each secret in ``text`` replaced by ``mark``; overlapping spans become one mark.

    A null text stays null.  Other columns are left as they are."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts.astype(object).where(texts.notna(), None):
            parts, done = [], 0
            for start, end, _ in all_spans(text or "", model):
                if start >= done:
                    parts += [text[done:start], mark]
                done = max(done, end)
            out.append(text if text is None or not parts else "".join([*parts, text[done:]]))
        return pd.Series(out, dtype=object)

    return documents.withColumn("text", clean(F.col("text").cast("string")))


def corpus_model(documents: DataFrame) -> SecretModel | None:
    """A model of the findings in about ``TRAINING_DOCUMENTS`` of the documents, chosen by their text."""
    share = min(1.0, TRAINING_DOCUMENTS / max(1, documents.count()))
    chosen = documents.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    return train(findings(chosen))


def run_secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_secrets(documents, corpus_model(documents)).select("doc_id", "secrets")

    def spans(kept: Column) -> Column:
        text = F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(text, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "model")
    return found.select(
        "doc_id", *map(count, KINDS[:3]),
        F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))

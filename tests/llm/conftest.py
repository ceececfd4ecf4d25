"""Made-up documents with every odd case the text operators must take."""

from __future__ import annotations

import pytest

ODD = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank", "en", 7.0),
    (2, None, None, None),
    (3, "", "en", 0.5),
    (4, " \t\n ", "en", 0.5),
    (5, "word " * 30_000, "en", 0.1),
    (6, "The quick brown fox jumps over the lazy dog near the river bank", "fr", 7.0),
    (6, "The quick brown fox jumps over the lazy dog near the river bank", "fr", 7.0),
    (None, "a row without an id", "en", 1.0),
    (8, "naïve ünïcode 漢字 😀 text", None, 1.0),
    (9, "x", "en", 1.0),
]
# ``score`` clashes with a column that an operator adds.
SCHEMA = "doc_id long, text string, lang string, score double"


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)

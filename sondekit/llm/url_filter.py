"""Allow or block web pages by their address: host and path rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds every vocabulary term in one pass over the address.  A hit counts
only between boundaries (no letter or digit beside it).  One strict term rejects the page, and so
do several different soft terms; a soft term that is repeated counts once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondekit.sources.tables import read_table

# Terms that block a page alone: English, then German, French, Spanish, Italian and Portuguese.
STRICT_TERMS = ("adult", "casino", "escort", "hentai", "malware", "phishing", "porn", "porno", "spam", "viagra",
                "warez", "xxx",
                "erotik", "kasino", "pornos", "spielhalle",
                "adulte", "pornographie",
                "pornografia", "putas",
                "incontri", "scommesse",
                "acompanhantes", "cassino")
# Terms of which several together do, in the same languages.
SOFT_TERMS = ("ads", "banner", "bet", "bets", "bonus", "cams", "cheap", "crack", "discount", "free", "jackpot", "keygen",
              "loan", "loans", "pills", "poker", "promo", "sex", "slots", "torrent", "track", "tracker", "win",
              "billig", "gewinn", "gratis", "kostenlos", "kredit", "rabatt", "werbung", "wetten",
              "gagner", "gratuit", "pari", "remise",
              "apuestas", "descuento", "ganar", "oferta", "prestamo", "sexo",
              "offerta", "prestito", "sconto", "sesso", "vincere",
              "apostas", "desconto", "emprestimo", "ganhar")
SOFT_HITS = 2

# Verdicts by host and path; the longest rule that fits an address decides it.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))

COLUMNS = "page_id long, host string, path string, rule string, verdict string, strict_hits int, soft_hits int"

# A-Z only: other letters keep their case.
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")


@lru_cache(maxsize=4)
def automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, terms in ((1, soft), (0, strict)):  # a term in both lists is strict
        for term in terms:
            found.add_word(term.lower(), (kind, term.lower()))
    found.make_automaton()
    return found


def term_hits(words: ahocorasick.Automaton, url: str) -> tuple[int, int]:
    """How many different strict and soft terms stand between boundaries."""
    url, hits = url.lower(), (set(), set())
    for last, (kind, term) in words.iter(url):
        first = last - len(term) + 1
        if not url[first - 1:first].isalnum() and not url[last + 1:last + 2].isalnum():
            hits[kind].add(term)
    return len(hits[0]), len(hits[1])


def split_address(url: str | None) -> tuple[str, str]:
    """Host, lower-cased, and path; both empty without ``://``."""
    match = ADDRESS.search(url or "")
    return (match[1].translate(ASCII_LOWER), match[2]) if match else ("", "")


def longest_rule(rules: dict[str, list[tuple[str, str]]], host: str, path: str) -> tuple[str, str] | None:
    """The longest rule, with its verdict, whose host is this one or a parent and whose path begins this path."""
    fitting, parent = [], host
    while parent:
        fitting += [(parent + start, verdict) for start, verdict in rules.get(parent, ()) if path.startswith(start)]
        parent = parent.partition(".")[2]
    return max(fitting, key=lambda x: len(x[0]), default=None)


def vocabulary(terms: DataFrame) -> dict[str, tuple[str, ...]]:
    """The ``strict`` and ``soft`` terms of a table with ``term`` and ``strict``, as ``judge_urls`` takes them.

    The list of terms goes to every task, so it should be one that people keep.  Null and empty terms are left out."""
    rows = terms.where(F.length("term") > 0).select("term", F.coalesce("strict", F.lit(False)).alias("strict")).distinct().collect()
    return {kind: tuple(sorted(r["term"] for r in rows if r["strict"] == (kind == "strict"))) for kind in ("strict", "soft")}


def judge_urls(pages: DataFrame, rules=RULES, strict=STRICT_TERMS, soft=SOFT_TERMS, soft_hits: int = SOFT_HITS) -> DataFrame:
    """One row per page: its host and path, the rule that fits or null, and the verdict.

    Needs ``page_id`` and ``url``; other columns are ignored.  A null or empty url fits no rule,
    holds no term and is allowed.  Repeated rows are judged each.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host.translate(ASCII_LOWER), []).append((slash + path, verdict))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, names = automaton(tuple(strict), tuple(soft)), [c.split()[0] for c in COLUMNS.split(", ")]
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = split_address(url)
                n_strict, n_soft = term_hits(words, url or "")
                rule, verdict = longest_rule(by_host, host, path) or (
                    None, "block" if n_strict or n_soft >= soft_hits else "allow")
                rows.append((host, path, rule, verdict, n_strict, n_soft))
            kinds = [pa.string()] * 4 + [pa.int32()] * 2
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [()] * 6, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(judge, COLUMNS)


def run_url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    return judge_urls(read_table(spark, base_dir, "pages"))

"""Quality rules against counting by the definition, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from sondekit.llm.quality_rules import PASSAGE, POLICIES, RULES, ablations, add_ledger, measure, passes, rule_bits

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plainly(text):
    words = WORD.findall(text)
    runs = [tuple(words[i:i + PASSAGE]) for i in range(len(words) - PASSAGE + 1)]
    again = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(PASSAGE)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    letters = [w for w in words if any(c.isalpha() for c in w)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
            len(again), len(letters), max(map(words.count, words), default=0))


@pytest.mark.parametrize("seed", range(25))
def test_measures_equal_plain_counts(seed):
    draw = random.Random(seed)
    signs = ["a", "b", "b b", " ", "\n", "\t", "\x0b", "\x1f", " ", "#", "<5>", "ß", "12", "one two three four five six seven eight nine\n"]
    text = "".join(draw.choices(signs, k=draw.choice([0, 3, 40, 400])))
    assert measure(text) == plainly(text)


def test_policies_and_ablations_read_the_ledger_alone(spark, odd, empty):
    ledger = add_ledger(odd)
    rows = ledger.withColumn("kept", passes(POLICIES["1"])).collect()
    assert len(rows) == odd.count() and [c for c in odd.columns if c not in ledger.columns] == []
    for r in rows:
        broken = [name for name, rule in RULES.items() if r["failed"] & rule_bits([name])]
        assert r["kept"] == (not broken)
        assert ("few_words" in broken) == (r["n_words"] < 20)
    found = {r["rule"]: r for r in ablations(ledger, POLICIES["1"]).collect()}
    assert set(found) == set(RULES)
    for name in RULES:
        bit = rule_bits([name])
        assert found[name]["failing"] == sum(bool(r["failed"] & bit) for r in rows)
        assert found[name]["only_this"] == sum(r["failed"] == bit for r in rows)
        assert found[name]["kept"] == sum(r["failed"] == 0 for r in rows)
    assert add_ledger(empty).count() == 0 and ablations(add_ledger(empty), POLICIES["base"]).count() == 0

"""Counts against brute force, the binomial test against exact sums, and what learned cutoffs spare."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb

import pytest

from shopsignals.llm import quality_rules as rules


def brute_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), dup, len(covered)


def test_counts_equal_brute_force(docs, no_docs):
    rng = random.Random(8)
    made_up = ["\n".join(rng.choices([" a b", "é | ü", "", "  ", "a b c d e f g h", "#漢 字", "a b\r"], k=rng.randint(1, 30))) for _ in range(200)]
    table = docs.sparkSession.createDataFrame([(i, t, "xx") for i, t in enumerate(made_up)], "doc_id long, text string, lang string")
    for source in (docs, table):
        texts = Counter((r.doc_id, *brute_counts(r.text)) for r in source.select("doc_id", "text").collect())
        found = rules.measure(source).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
        assert Counter(tuple(r) for r in found) == texts
    assert rules.measure(no_docs).count() == 0


def test_binomial_chances_are_exact():
    for good, lost, risk in [(10, 0, 0.05), (59, 0, 0.05), (400, 9, 0.05), (400, 0, 0.2), (3000, 120, 0.05), (5, 5, 0.1), (0, 0, 0.1)]:
        exact = sum(comb(good, i) * risk**i * (1 - risk) ** (good - i) for i in range(lost + 1))
        assert rules.chance_of_fewer(lost, good, risk) == pytest.approx(exact, rel=1e-9)
    assert rules.chance_of_fewer(2_000_000, 50_000_000, 0.05) < 1e-300


def labelled(spark, lang: str | None, good: int, poor: int, first: int):
    """Made-up documents: poor ones are full of symbols, and one good one in fifty is too."""
    rng = random.Random(first)
    rows = []
    for i in range(good + poor):
        plain = i < good and i % 50
        mark = "" if plain else "*&"
        rows.append((first + i, " ".join(f"w{rng.randrange(10**6):06d}{mark}" for _ in range(30)), lang, int(i < good)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_cutoffs_are_proven_on_good_documents(spark, no_docs):
    docs = labelled(spark, "aa", 1200, 200, 0).unionAll(labelled(spark, None, 1200, 200, 5000)).unionAll(labelled(spark, "few", 30, 30, 9000))
    labels = docs.select("doc_id", "quality").unionAll(spark.createDataFrame([(1, None), (None, 1), (77777, 0)], "doc_id long, quality int"))
    measured = rules.measure(docs)
    cutoffs = rules.learn_cutoffs(measured, labels)
    assert {r.stratum for r in cutoffs.collect()} == {"aa", ""}
    judged = rules.judge(measured, cutoffs).join(docs.select("doc_id", "quality"), "doc_id").collect()
    assert len(judged) == docs.count()
    for stratum in ("aa", ""):
        own = [r for r in judged if r.stratum == stratum]
        assert not any(r.kept for r in own if not r.quality)
        assert sum(not r.kept for r in own if r.quality) <= rules.RISK * 1200
    # Too few labels to prove a limit, or a limit below what the rule costs: nothing is rejected.
    assert all(r.kept for r in judged if r.stratum == "few")
    assert rules.learn_cutoffs(measured, labels, risk=0.01).count() == 0
    assert rules.judge(measured, rules.learn_cutoffs(measured, labels.limit(0))).filter("not kept").count() == 0
    assert rules.judge(rules.measure(no_docs), cutoffs).count() == 0

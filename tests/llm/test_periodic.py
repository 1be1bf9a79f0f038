"""Periodic runs against a brute-force search."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from shopsignals.llm import periodic


def brute_runs(own: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    """Try every period: maximal stretches where words that far apart agree, unless a smaller period gives the same stretch."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(own) // 2 + 1):
        i = 0
        while i + q < len(own):
            end = i
            while end + q < len(own) and own[end] == own[end + q]:
                end += 1
            if end + q - i >= max(least, 2 * q):
                found.setdefault((i, end + q), q)
            i = end + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def made_up_texts(n: int) -> list[str]:
    """Texts over few words, many with a stretch copied several times; made up for the test."""
    rng = random.Random(n)
    out = []
    for _ in range(n):
        own = rng.choices("abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.randint(0, 90))
        for _ in range(rng.randint(0, 2)):
            at, p = rng.randint(0, len(own)), rng.randint(1, 15)
            own[at:at] = (own[at : at + p] * rng.randint(2, 7))[: rng.randint(1, 70)]
        out.append(" ".join(own))
    return out


def test_runs_equal_brute_force(spark):
    texts = [*made_up_texts(700), None, "", " \n\t", "one", "a " * 5000, "É é " * 12, "x y " * 12]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    rows = {r.doc_id: r for r in periodic.run_report(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(own) if len(own) < 1000 else [(0, len(own), 1)]
        assert [tuple(r) for r in rows[i].runs] == runs, text
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (rows[i].n_runs, rows[i].start, rows[i].length, rows[i].period) == (len(runs), *best)
        assert rows[i].exponent_milli == (1000 * best[1] // best[2] if runs else None)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        left = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert rows[i].collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()
        assert rows[i].runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()


def test_other_least_lengths(spark):
    for least in (2, 3, 7, 20):
        for text in made_up_texts(60):
            own = text.split()
            codes = np.array([ord(w) for w in own], np.uint64)
            assert periodic.find_runs(codes, np.array([0, len(own)]), least)[0] == brute_runs(own, least)


def test_odd_tables(docs, no_docs):
    assert periodic.collapse_runs(no_docs).count() == 0
    assert periodic.collapse_runs(docs).count() == docs.count()

"""Near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shopsignals.llm import repeats, similarity


def shingles(text: str | None) -> frozenset:
    own = (text or "").encode().lower().split()
    if len(own) < 5:
        return frozenset([tuple(own)] if own else [])
    return frozenset(tuple(own[k : k + 5]) for k in range(len(own) - 4))


def classes(rows: list) -> Counter:
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    lowest: dict[int, int] = {}
    for r, (i, _) in zip(root, rows):
        if i is not None:
            lowest[r] = min(lowest.get(r, i), i)
    return Counter((i, len(s), lowest.get(r, i) if s else i) for r, s, (i, _) in zip(root, sets, rows))


@pytest.mark.parametrize("crowd,region", [(256, 512), (2, 8)])
def test_near_copies_match_brute_force(docs, texts, monkeypatch, crowd, region):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    monkeypatch.setattr(similarity, "REGION", region)
    found = similarity.near_copies(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == classes(texts)


def test_pairs_on_both_sides_of_a_full_sketch_are_linked(spark):
    # Made-up texts: each shorter one lies within its partner, and no third text shares anything with them.
    sizes = [(48, 64), (49, 65), (62, 82), (64, 82), (64, 85), (65, 86), (80, 106)]
    rows = []
    for k, (short, long) in enumerate(sizes * 12):
        own = [f"p{k}w{i}" for i in range(long + 4)]
        rows += [(2 * k, " ".join(own[: short + 4])), (2 * k + 1, " ".join(own))]
    found = similarity.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_texts_that_share_half_of_a_template_are_not_compared_with_all(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CROWD", 32)
    monkeypatch.setattr(similarity, "REGION", 64)
    placed, links_of = [], similarity.links_of
    monkeypatch.setattr(similarity, "links_of", lambda texts, places: placed.append(places.count()) or links_of(texts, places))
    # Made-up texts: half of each is the same, and only the last has a near copy.
    template = " ".join(f"t{i}" for i in range(90))
    rows = [(k, f"{template} " + " ".join(f"p{k}w{i}" for i in range(90))) for k in range(400)]
    rows.append((400, f"{rows[-1][1]} more"))
    found = similarity.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: min(k, 399) for k, _ in rows}
    assert sum(placed[1:]) <= len(rows)


def test_one_of_each_class_stays(docs, texts):
    kept = similarity.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({i for i, _, c in classes(texts) if i is not None and i == c})


def cut(rows: list, length: int = 400) -> Counter:
    data = [(t or "").encode() for _, t in rows]
    windows = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for (i, _), d in zip(rows, data):
        gone, upto, spans = bytearray(len(d)), -1, 0
        for k in range(len(d) - length + 1):
            if windows[d[k : k + length]] > 1:
                spans += k > upto
                gone[max(k, upto) : k + length] = b"\1" * (k + length - max(k, upto))
                upto = k + length
        left = bytes(b for b, g in zip(d, gone) if not g)
        out.append((i, len(d), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("together, length", [(1024, 400), (2, 400), (1024, 250)])
def test_repeats_match_brute_force(docs, texts, monkeypatch, together, length):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    found = repeats.remove_repeats(docs, length).select("doc_id", "cut_bytes", "cut_removed", "cut_spans", "cut_sha256").collect()
    assert Counter(map(tuple, found)) == cut(texts, length)


def test_empty_tables(no_docs):
    assert similarity.near_copies(no_docs).count() == 0
    assert repeats.remove_repeats(no_docs).count() == 0


def test_memory_for_finding_runs_does_not_grow_with_the_batch():
    letters = np.random.default_rng(1).integers(97, 123, (2000, 2000), dtype=np.uint8)
    batch = pa.RecordBatch.from_pydict({"text_key": np.arange(2000), "text": [row.tobytes().decode() for row in letters]})
    tracemalloc.start()
    try:
        found = sum(b.num_rows for b in repeats.find_runs(iter([batch]), 250))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > 2000 and peak < 80_000_000

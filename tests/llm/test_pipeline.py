"""The chain from raw documents to packed sequences, on made-up texts and odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from shopsignals.llm import packing

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of which some are toxic, near copies, or share a passage of about fifty words."""
    rng = random.Random(9)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ale", "ino", "ura", "eso", "ody", "ink")]
    passage = " ".join(rng.choices(words, k=65))
    rows, labels = [], []
    for i in range(700):
        own = rng.choices(words, k=rng.randint(30, 90))
        toxic = i % 10 == 0
        if toxic:
            own[5:15] = rng.choices(["vileword", "foulword", "nastyword"], k=10)
        if i % 50 == 1:
            own[20:20] = passage.split()
        rows.append((i, " ".join(own), "en", "big" if i % 4 else "small"))
        labels.append((i, 1, int(toxic)))
        if i % 100 == 3:
            rows.append((i + 1000, " ".join([*own, "end"]), "en", None))
    rows += [rows[5], (2000, None, None, None), (2001, "", "en", "big"), (2002, " \n", "en", "big"), (2003, "short", None, "big"), (None, "no id", "en", "big")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, passage


@needs_tokenizer
def test_every_stage_takes_effect(spark, folder, tmp_path):
    path, passage = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, path).write.parquet(f"{tmp_path}/{number}")
        after = spark.read.parquet(f"{tmp_path}/{number}")
        assert after.columns == docs.columns or name == "packing"
        docs, kept[name] = after, after.collect()
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    plain = {i for i in range(700) if i % 10}
    assert plain <= ids["toxicity"] and not ids["toxicity"] & set(range(0, 700, 10))
    assert ids["near copies"] == ids["toxicity"] - set(range(1000, 1999)) and len(kept["near copies"]) == len(ids["near copies"])
    assert not any(passage in (r.text or "") for r in kept["repeated passages"])
    assert len(kept["mixing"]) == len(kept["repeated passages"]) and ids["mixing"] == ids["packing"] == ids["near copies"]


@needs_tokenizer
def test_sources_keep_their_share_along_the_sequences(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["one", "two", "three"], k=rng.randint(5, 60))), "en", "small" if i % 5 == 0 else "big", 0) for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    packed = packing.pack_in_order(spark.read.parquet(f"{tmp_path}/mixed"), packing.tokenizer_file(), 512, 300).collect()
    assert Counter(r.doc_id for r in packed) == Counter(range(6000))
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append(r)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))] and sum(r.length for r in own) <= 512
    order = [r.doc_id for s in sorted(sequences) for r in sequences[s]]
    # Weights go by the square root of the sizes, one to two here, until the small source ends after 3,600 documents.
    for start in range(0, 3000, 600):
        small = sum(i % 5 == 0 for i in order[start : start + 600])
        assert 150 <= small <= 250
    assert len(sequences) < 1.15 * sum(r.length for r in packed) / 512 + 1


@needs_tokenizer
def test_packing_in_order_takes_any_table(docs, no_docs):
    rows = packing.pack_in_order(docs, packing.tokenizer_file(), 512).collect()
    wanted = packing.pack(docs, packing.tokenizer_file(), 512).collect()
    key = lambda r: str((r.doc_id, r.piece, r.start, r.length, r.ids_crc32))
    assert sorted(map(key, rows)) == sorted(map(key, wanted))
    assert packing.pack_in_order(no_docs, packing.tokenizer_file()).count() == 0

"""Toxicity and language-model scores by held-out quality; license notices by worked cases."""

from __future__ import annotations

import math
import zlib

from shopsignals.llm import license_rules, licenses, toxicity


def test_toxicity_finds_held_out_toxic_documents(spark, mid_dir):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect()}
    rows = [r for r in toxicity.corpus_toxicity(spark, mid_dir).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert rows and all(0 <= r.score <= 1 for r in rows)
    right = sum(r.predicted == int(labels[r.doc_id]) for r in rows)
    assert right / len(rows) >= 0.95


def test_license_notices(spark):
    cases = [
        (1, "Released Under the MIT License.", 5, 1, 1, 1, "mit"),
        (2, "apache license, version 2 and CC-BY-NC; under the mit license", 12, 3, 0, 8, "apache-2,cc-by-nc,mit"),
        (3, "permit the licensee", 3, 0, None, None, ""),
        (4, "", 0, 0, None, None, ""),
        (5, None, 0, 0, None, None, ""),
    ]
    table = spark.createDataFrame([(i, t, "clash") for i, t, *_ in cases], "doc_id long, text string, words string")
    found = {r.doc_id: r for r in licenses.scan(table).collect()}
    for i, _, n_words, n_base, first, last, base in cases:
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (n_words, n_base, first, last, base)
        assert set(filter(None, base.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


#: Made-up notices and the labels they must get.
NOTICES = {
    "released under the GPL v3": "gpl-3",
    "under the terms of the GPL 3": "gpl-3",
    "This module is MIT-licensed.": "mit",
    "Text: CC BY-SA 4.0": "cc-by-sa",
    "CC BY-NC-SA 4.0 applies": "cc-by-nc,cc-by-nc-sa",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2",
    "GNU Lesser General Public License, version 2.1": "lgpl-2.1",
    "released under the BSD 3-clause license and into the public domain": "bsd-3-clause",
    "it was placed in the public domain": "public-domain",
    "the general public may visit; MIT and Apache helicopters, poetic and artistic license": "",
}


def test_license_labels(spark):
    long = "filler words " * 50_000
    rows = [(t, t, labels) for t, labels in NOTICES.items()]
    rows += [rows[0], ("long", f"{long} {rows[0][0]} {long}", "gpl-3")]
    table = spark.createDataFrame(rows, "doc_id string, text string, labels string")
    found = {r.doc_id: r for r in licenses.scan(table).collect()}
    assert {k: r.labels for k, r in found.items()} == {k: labels for k, _, labels in rows}


def test_priority_and_suppression(spark):
    rules = [
        license_rules.Rule("one", "one two three", "whole", 2, 0.5),
        license_rules.Rule("two", "two", "within", 1, 0.9),
        license_rules.Rule("three", "three four", "overlapping", 1, 0.6),
        license_rules.Rule("one", "one two th\\w+", "worse", 3, 0.7),
    ]
    table = spark.createDataFrame([(1, "one two three four"), (2, "two")], "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.score) for r in licenses.scan(table, own=rules).collect()}
    assert found == {1: ("overlapping,whole", 0.6), 2: ("within", 0.9)}


def test_keywords_lose_no_match(spark):
    rules = license_rules.rules()
    assert len(rules) > 300
    table = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    ungated = [rule._replace(keyword=" ") for rule in rules]
    assert sorted(licenses.scan(table).collect()) == sorted(licenses.scan(table, own=ungated).collect())

"""Reject poor documents by rules whose cutoffs provably spare good ones.

Every rule measures one fault of a text in thousandths: symbols, punctuation, capitals, stuttered or
repeated words, repeated lines. Half of the labelled documents propose cutoffs: for each stratum (a language) and rule the
one that catches most poor documents for the fewest good ones. The other half is the
holdout. In the order of their gain the rules of a stratum join one by one, and each time an exact binomial test must
show that all joined rules together reject at most a share ``RISK`` of the stratum's good documents; the
first failure ends the stratum's list. Testing in a fixed order needs no further correction within a stratum, and the
allowed error ``DOUBT`` is divided by the number of strata, so with a probability of 1 - DOUBT the limit holds in all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignals.llm import words
from shopsignals.llm.periodic import window_keys
from shopsignals.llm.tables import documents, keep

RISK = 0.05
DOUBT = 0.05
#: A good document lost counts as much as this many poor ones missed.
REGRET = 10
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30

#: The fault that each rule measures, and what it is a share of.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "punctuation": ("n_marks", "word_chars"),
    "capitals": ("n_capitals", "n_letters"),
    "stutter": ("n_stutters", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_letters", "n_stutters", "n_lines"]

_BYTES = np.arange(256)
_BLANK = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_CLASSES = {
    "word_chars": ~_BLANK & (_BYTES & 0xC0 != 0x80),
    "n_symbols": np.isin(_BYTES, list(b"#*$%&|<>")),
    "n_marks": np.array([33 <= b < 127 and not chr(b).isalnum() for b in _BYTES]),
    "n_capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "n_letters": (_BYTES | 32 >= 97) & (_BYTES | 32 <= 122),
}


def count_faults(texts: words.Texts) -> dict[str, np.ndarray]:
    """The counts of each text."""
    starts, ends, firsts = words.spans(texts)
    hashes = words.hashes(texts, starts, ends, fold=False)
    out = {"n_words": np.diff(firsts)}
    for name, member in _CLASSES.items():
        out[name] = np.diff(np.append(0, np.cumsum(member[texts.data]))[texts.bounds])
    places, keys = window_keys(hashes, firsts, WINDOW)
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    # A word is covered if one of the WINDOW windows that end at it or later starts at or before it.
    edge = np.zeros(len(hashes) + 1, np.int64)
    twice = places[times[which] > 1]
    edge[twice] += 1
    edge[twice + WINDOW] -= 1
    stutter = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    stutter[firsts[:-1][np.diff(firsts) > 0]] = False
    for name, flags in (("n_repeat_words", np.cumsum(edge)[:-1] > 0), ("n_stutters", stutter)):
        out[name] = np.diff(np.append(0, np.cumsum(flags))[firsts])
    data, bounds = texts.data.tobytes(), texts.bounds.tolist()
    lines = [[line for line in data[a:b].split(b"\n") if line.strip()] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    out["n_lines"] = np.array([len(own) for own in lines])
    out["n_dup_lines"] = np.array([len(own) - len(set(own)) for own in lines])
    return out


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per row of ``docs``: doc_id, its stratum as text (a null is empty) and the counts of its whole text.

    Words are split at ASCII white space and keep their case; a null or empty text has only zeros. Rows are
    measured one by one, so repeated rows repeat, an empty table gives an empty one, and other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.slices(batch.column("text")):
                found, n = count_faults(texts), len(texts.bounds) - 1
                own = [batch.column(name).slice(texts.first, n) for name in ("doc_id", "stratum")]
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(found[c], pa.int64()) for c in COUNTS)], ["doc_id", "stratum", *COUNTS])

    rows = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = rows.mapInArrow(scan, f"doc_id {kind}, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def fault(rule: str) -> Column:
    """How strongly a document breaks a rule, in thousandths."""
    part, whole = RULES[rule]
    return F.floor(1000 * F.col(part) / F.greatest(part, whole, F.lit(1))).cast("int")


def chance_of_fewer(lost: int, good: int, risk: float) -> float:
    """The probability that at most ``lost`` of ``good`` documents are rejected if each is with probability ``risk``."""
    if lost >= good:
        return 1.0
    # Terms further below the mean than this are too small to change a double.
    i = np.arange(max(0, lost - 60 * math.isqrt(good) - 60), lost + 1)
    first = int(i[0])
    log = math.lgamma(good + 1) - math.lgamma(first + 1) - math.lgamma(good - first + 1) + first * math.log(risk) + (good - first) * math.log1p(-risk)
    steps = np.log((good - i[:-1]) / (i[:-1] + 1)) + math.log(risk) - math.log1p(-risk)
    return float(min(1.0, np.exp(log + np.append(0, np.cumsum(steps))).sum()))


def chances(lost: pd.Series, good: pd.Series, risk: pd.Series) -> pd.Series:
    return pd.Series([chance_of_fewer(int(k), int(n), float(r)) for k, n, r in zip(lost, good, risk, strict=True)], dtype=float)


def propose(tuning: DataFrame) -> DataFrame:
    """Per stratum and rule the most useful cutoff, numbered within the stratum by falling gain: stratum, rule, cutoff, place."""
    faults = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), fault(rule).alias("cutoff")) for rule in RULES]))
    counts = tuning.select("stratum", "good", faults.alias("f")).groupBy("stratum", "f.rule", "f.cutoff")
    counts = counts.agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("poor"))
    every = Window.partitionBy("stratum", "rule")
    above = every.orderBy(F.desc("cutoff"))
    share = lambda name: F.sum(name).over(above) / F.greatest(F.sum(name).over(every), F.lit(1))
    gains = counts.select("stratum", "rule", "cutoff", (share("poor") - REGRET * share("good")).alias("gain")).filter("gain > 0 and cutoff > 0")
    best = gains.groupBy("stratum", "rule").agg(F.max(F.struct("gain", "cutoff")).alias("best"))
    order = Window.partitionBy("stratum").orderBy(F.desc("best.gain"), "rule")
    return best.select("stratum", "rule", "best.cutoff", F.row_number().over(order).alias("place"))


def as_list(cutoffs: DataFrame) -> DataFrame:
    """One row per stratum with all its cutoffs."""
    return cutoffs.groupBy("stratum").agg(F.collect_list(F.struct("place", "rule", "cutoff")).alias("cutoffs"))


def first_broken() -> Column:
    """The first rule (place, rule) of the column ``cutoffs`` that a document breaks, or null."""
    faults = F.create_map(*[c for rule in RULES for c in (F.lit(rule), fault(rule))])
    broken = F.filter("cutoffs", lambda c: faults[c.rule] >= c.cutoff)
    return F.array_min(F.transform(broken, lambda c: F.struct(c.place.alias("place"), c.rule.alias("rule"))))


def learn_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """The cutoffs that passed their test: stratum, rule, cutoff (the least rejected fault), place, lost and good documents of the holdout.

    A stratum with too few labelled good documents to prove anything gets no cutoff. Documents without a quality label, and those that
    fail the fixed rules, take no part; one labelled both good and poor is poor.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min((F.col("quality") > 0).cast("int")).alias("good"))
    rows = keep(measured.filter(~F.col("base_failed")).join(known, "doc_id"))
    holdout = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(2)) == 0
    proposed = keep(propose(rows.filter(~holdout)))
    spared = rows.filter(holdout & (F.col("good") == 1)).join(as_list(proposed), "stratum")
    lost = spared.groupBy("stratum", first_broken()["place"].alias("place")).agg(F.count(F.lit(1)).alias("n"))
    sizes = lost.groupBy("stratum").agg(F.sum("n").alias("good"))
    steps = proposed.join(lost.filter("place is not null"), ["stratum", "place"], "left").join(sizes, "stratum")
    so_far = Window.partitionBy("stratum").orderBy("place")
    steps = steps.withColumn("lost", F.sum(F.coalesce("n", F.lit(0))).over(so_far))
    strata = F.lit(max(sizes.count(), 1))
    chance = F.pandas_udf(chances, "double")
    tested = steps.withColumn("passed", chance("lost", "good", F.lit(float(risk))) <= doubt / strata)
    passed = tested.withColumn("passed", F.min("passed").over(so_far)).filter("passed")
    return passed.select("stratum", "rule", "cutoff", "place", "lost", "good")


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``broken_rule`` (the first learned rule a document breaks, else null) and ``kept`` to measured documents."""
    joined = measured.join(as_list(cutoffs), "stratum", "left").withColumn("broken_rule", first_broken()["rule"])
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("broken_rule").isNull()).drop("cutoffs")


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether it is kept."""
    measured = keep(measure(documents(spark, data_dir)))
    cutoffs = keep(learn_cutoffs(measured, spark.read.parquet(f"{data_dir}/labels.parquet")))
    shown = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "stratum", "broken_rule"]
    return judge(measured, cutoffs).select(*shown)

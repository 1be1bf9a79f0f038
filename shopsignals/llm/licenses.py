"""Find license notices in texts with ordered signature rules, using Spark SQL functions only.

A rule is a regular expression over words, a keyword that each of its matches holds, a label and a priority.
Only rules whose keyword occurs in a text are tried on it. Where detections overlap, one that lies within another
is dropped, and of two on the same words the rule of better priority wins.
"""

from __future__ import annotations

import json
import string
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.llm.license_rules import BASE, Rule, rules
from shopsignals.llm.tables import documents

#: Characters that never belong to a word; A-Z are lower-cased before words are compared.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

def spaces(text: str) -> str:
    return f"length({text}) - length(replace({text}, ' ', ''))"


def by_keyword(signatures: list[tuple[Rule, bool]]) -> Column:
    """The rules, each with whether it is a base phrase, as an array of keywords with their rules."""
    grouped: dict[str, list[dict]] = {}
    for rule, base in signatures:
        grouped.setdefault(rule.keyword, []).append(rule._asdict() | {"pattern": f" {rule.pattern}(?= )", "base": base})
    # One constant in the plan; building it from single expressions takes far longer than the scan.
    constant = json.dumps([{"keyword": key, "rules": own} for key, own in grouped.items()])
    return F.from_json(F.lit(constant), "array<struct<keyword:string,rules:array<struct<pattern:string,priority:int,confidence:double,label:string,base:boolean>>>>")


def detections(words: str, signatures: list[tuple[Rule, bool]]) -> Column:
    """All places of all rules in a column of lower-case words, each with a blank before and after it."""

    def places(rule: Column) -> Column:
        gaps, own = F.split(F.col(words), rule["pattern"], -1), F.regexp_extract_all(F.col(words), rule["pattern"], F.lit(0))
        count = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))
        steps = F.transform(own, lambda x, i: F.struct(count(F.get(gaps, i)).alias("gap"), count(x).alias("own")))
        start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<first:int,last:int>>)").alias("found"))
        step = lambda s, x: F.struct(
            (s["at"] + x["gap"] + x["own"]).alias("at"),
            F.concat(s["found"], F.array(F.struct((s["at"] + x["gap"]).alias("first"), (s["at"] + x["gap"] + x["own"] - 1).alias("last")))).alias("found"),
        )
        found = F.aggregate(steps, start, step, lambda s: s["found"])
        return F.transform(
            found,
            lambda x: F.struct(x["first"].alias("first"), (-x["last"]).alias("minus_last"), rule["priority"].alias("priority"), rule["label"].alias("label"), rule["confidence"].alias("confidence"), rule["base"].alias("base")),
        )

    tried = F.filter(by_keyword(signatures), lambda r: F.contains(F.col(words), r["keyword"]))
    return F.array_sort(F.flatten(F.transform(F.flatten(F.transform(tried, lambda r: r["rules"])), places)))


def scan(docs: DataFrame, name: str = "doc_id", own: list[Rule] | None = None) -> DataFrame:
    """One row per row of ``docs`` (columns ``name`` and text; others are ignored).

    Returns n_words; n_base, first_word, last_word and base_labels for the base phrases; labels of every
    detection left after suppression, with the base ones; and score, the best confidence among them (0 without
    any). ``own`` replaces the rules tried besides the base phrases. A null or empty text has no words. Repeated rows get equal results; an empty table gives an empty one.
    """
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), BETWEEN_WORDS, " ")), F.lit(" "))
    signatures = [(rule, True) for rule in BASE] + [(rule, False) for rule in (rules() if own is None else own)]
    rows = docs.select(name, words.alias("words")).select(name, "words", F.lower("words").alias("folded"))
    keywords = {rule.keyword for rule, _ in signatures}
    # A text that holds a keyword also holds every keyword within it.
    shortest = sorted(k for k in keywords if not any(other in k for other in keywords - {k}))
    gate = reduce(or_, [F.contains("folded", F.lit(k)) for k in shortest])
    lower = F.translate("words", string.ascii_uppercase, string.ascii_lowercase)
    rows = rows.select(name, F.expr(f"cast(if(words = '  ', 0, {spaces('words')} - 1) as long)").alias("n_words"), F.when(gate, lower).alias("words"))
    kind = "array<struct<first:int,minus_last:int,priority:int,label:string,confidence:double,base:boolean>>"
    found = rows.select(name, "n_words", F.when(F.col("words").isNotNull(), detections("words", signatures)).otherwise(F.expr(f"cast(array() as {kind})")).alias("found"))
    # In order of first word, then longest: whatever ends no later than what came before lies within it.
    left = F.expr("""aggregate(found, struct(-1 as upto, cast(array() as array<string>) as labels, cast(0 as double) as score),
        (s, x) -> if(-x.minus_last > s.upto, struct(-x.minus_last as upto, array_union(s.labels, array(x.label)) as labels, greatest(s.score, x.confidence) as score), s))""")
    out = found.select(name, "n_words", F.expr("filter(found, x -> x.base)").alias("base"), left.alias("left"))
    return out.select(
        name,
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.expr("cast(array_min(base.first) as long)").alias("first_word"),
        F.expr("cast(array_max(base.first) as long)").alias("last_word"),
        F.expr("array_join(array_sort(array_distinct(base.label)), ',')").alias("base_labels"),
        F.expr("array_join(array_sort(array_union(base.label, left.labels)), ',')").alias("labels"),
        F.expr("greatest(left.score, if(size(base) > 0, 0.9D, 0D))").alias("score"),
    )


def corpus_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document."""
    return scan(documents(spark, data_dir))

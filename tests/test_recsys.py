"""Recommender features, sampling, baselines and metrics."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopsignals.operators import evaluate as E
from shopsignals.operators import features as Fe
from shopsignals.operators import recommend as R
from shopsignals.operators import sampling as S
from shopsignals.plans import recsys_jobs as J
from shopsignals.plans import recsys_sql as Q
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.fixture(scope="module")
def run(spark, mid_dir):
    return J.RecsysRun(spark, mid_dir)


@pytest.mark.parametrize(
    "job, sql, min_rows",
    [
        (J.member_universe, Q.MEMBER_UNIVERSE_SQL, 100),
        (J.rfm_summary, Q.RFM_SUMMARY_SQL, 100),
        (J.behavior_funnel, Q.BEHAVIOR_FUNNEL_SQL, 100),
        (J.user_features, Q.USER_FEATURES_SQL, 100),
        (J.product_features, Q.PRODUCT_FEATURES_SQL, 100),
        (J.positive_interactions, Q.POSITIVE_INTERACTIONS_SQL, 100),
        (J.category_encoding, Q.CATEGORY_ENCODING_SQL, 4),
        (J.feature_standardization, Q.FEATURE_STANDARDIZATION_SQL, 17),
        (J.popular_recommendations, Q.POPULAR_RECOMMENDATIONS_SQL, 1000),
        (J.ranking_metrics, Q.RANKING_METRICS_SQL, 4),
        (J.bundle_recommendations, Q.BUNDLE_RECOMMENDATIONS_SQL, 1),
    ],
    ids=lambda x: getattr(x, "__name__", None) if callable(x) else None,
)
def test_job_matches_sql(spark, mid_dir, con, job, sql, min_rows):
    assert_same(job(spark, mid_dir), con, sql, min_rows=min_rows)


def test_negative_samples_meet_quota_and_avoid_positives(run):
    pos = run.positives
    neg = run.negatives
    catalog = run.product_features.select("ProductId").distinct().count()
    assert neg.join(pos, ["ShopMemberId", "ProductId"]).count() == 0
    assert neg.groupBy("ShopMemberId", "ProductId").count().where("count > 1").count() == 0
    p = {r.ShopMemberId: r["count"] for r in pos.groupBy("ShopMemberId").count().collect()}
    n = {r.ShopMemberId: r["count"] for r in neg.groupBy("ShopMemberId").count().collect()}
    for m, pc in p.items():
        assert n.get(m, 0) == min(4 * pc, catalog - pc)


def test_negative_samples_worked_quota(spark):
    catalog = spark.createDataFrame([(f"s{i}",) for i in range(10)], "ProductId string")
    pos = spark.createDataFrame(
        [("a", "s0", 1)] + [("b", f"s{i}", 1) for i in range(3)] + [("c", f"s{i}", 1) for i in range(10)],
        "ShopMemberId string, ProductId string, label int",
    )
    got = {r.ShopMemberId: r["count"] for r in S.negative_samples(pos, catalog).groupBy("ShopMemberId").count().collect()}
    assert got.get("a") == 4 and got.get("b") == 7 and got.get("c", 0) == 0


def test_sampling_ignores_partitioning(run):
    a = sorted(tuple(r) for r in run.negatives.collect())
    b = sorted(tuple(r) for r in S.negative_samples(run.positives.repartition(3), run.product_features.select("ProductId").repartition(5)).collect())
    assert a == b


def test_draws_ignore_session_settings(spark):
    catalog = spark.createDataFrame([(f"s{i}", 1) for i in range(300)], "ProductId string, purchase_count long")
    bought = spark.createDataFrame([(f"m{i}", f"s{(7 * i + j) % 300}") for i in range(20) for j in range(i + 1)], "ShopMemberId string, ProductId string")
    drawn = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        drawn.append([sorted(map(tuple, df.collect())) for df in (S.negative_samples(bought, catalog.select("ProductId")), R.recommend_random(bought, catalog, bought))])
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert drawn[0] == drawn[1] and all(drawn[0])


def test_members_draw_within_their_own_rows(spark, monkeypatch):
    catalog = spark.range(400).select(F.format_string("s%03d", "id").alias("ProductId"), F.col("id").alias("idx"))
    bought = spark.range(60).select(F.format_string("m%02d", "id").alias("ShopMemberId"), F.explode(F.sequence(F.lit(0), F.col("id").cast("int"))).alias("i"))
    bought = bought.select("ShopMemberId", F.format_string("s%03d", "i").alias("ProductId"))
    members = bought.select("ShopMemberId").distinct()
    in_rounds = S.sample_unbought(members, F.lit(20), catalog, bought, row_draws=0)
    wanted = sorted(map(tuple, in_rounds.collect()))
    assert len(wanted) == 60 * 20

    def refuse(*_):
        raise AssertionError("a row for each draw")

    monkeypatch.setattr(S, "_sample_in_rounds", refuse)
    assert sorted(map(tuple, S.sample_unbought(members, F.lit(20), catalog, bought).collect())) == wanted


def test_equal_scores_go_to_the_smaller_sku(spark):
    items = spark.createDataFrame([(f"s{i:02}", [1.0 if i == 30 else 0.0]) for i in range(40)], "ProductId string, vector array<float>")
    users = spark.createDataFrame([("none", [0.0]), ("one", [1.0])], "ShopMemberId string, vector array<float>")
    bought = spark.createDataFrame([("none", "s01")], "ShopMemberId string, ProductId string")
    for block in (7, 100):
        rows = R.recommend_top_k(users, items, bought, 3, block, head_rows=0).orderBy("ShopMemberId", "RecommendRank").collect()
        assert [r.ProductId for r in rows] == ["s00", "s02", "s03", "s30", "s00", "s01"]


def test_random_recommendations(run):
    recs = run.random
    assert recs.join(run.bought, ["ShopMemberId", "ProductId"]).count() == 0
    rows = recs.orderBy("ShopMemberId", "RecommendRank").collect()
    by_member: dict = {}
    for r in rows:
        by_member.setdefault(r.ShopMemberId, []).append(r)
    for lst in by_member.values():
        scores = [r.Score for r in lst]
        assert all(0 <= s < 1 for s in scores) and all(x > y for x, y in zip(scores, scores[1:]))
        assert [r.RecommendRank for r in lst] == list(range(1, len(lst) + 1)) and len(lst) <= 10
    assert len(by_member) == run.user_features.count()


def test_metrics_worked_case(spark):
    recs = spark.createDataFrame([("m", 1, "a"), ("m", 2, "b"), ("m", 3, "c")], "ShopMemberId string, RecommendRank int, ProductId string")
    truth = spark.createDataFrame([("m", "b"), ("m", "z")], "ShopMemberId string, ProductId string")
    got = {r.metric: round(r.value, 6) for r in E.ranking_metrics(recs, truth, 3).collect()}
    assert got == {"HitRate": 1.0, "Precision": 0.333333, "Recall": 0.5, "NDCG": 0.386853}


def test_metrics_empty_is_zero(spark):
    recs = spark.createDataFrame([], "ShopMemberId string, RecommendRank int, ProductId string")
    truth = spark.createDataFrame([("m", "b")], "ShopMemberId string, ProductId string")
    assert {r.value for r in E.ranking_metrics(recs, truth).collect()} == {0.0}


def test_tfidf_matches_brute_force(spark, run):
    docs = run.product_features.select("ProductId", "text")
    got = {r.ProductId: r.vector for r in Fe.tfidf_vectors(docs).collect()}
    rows = docs.collect()
    toks = {r.ProductId: re.findall(r"\w{2,}", r.text.lower()) for r in rows}
    total = Counter(t for ts in toks.values() for t in ts)
    vocab = sorted(sorted(total, key=lambda t: (-total[t], t))[:384])
    dfs = Counter(t for ts in toks.values() for t in set(ts))
    n = len(rows)
    for pid, ts in list(toks.items())[:200]:
        c = Counter(ts)
        w = [c[t] * (math.log((1 + n) / (1 + dfs[t])) + 1) for t in vocab]
        norm = math.sqrt(sum(x * x for x in w)) or 1.0
        exp = [x / norm for x in w] + [0.0] * (384 - len(vocab))
        assert len(got[pid]) == 384
        assert all(abs(a - b) < 1e-5 for a, b in zip(got[pid], exp))


def test_encoding_worked_case(spark):
    users = spark.createDataFrame([("F", "UNK"), ("UNK", "UNK"), ("m", "UNK")], "Gender string, MemberCardLevel string")
    codes = {(r.column_name, r.value): r.code for r in Fe.encode_categories(users).collect()}
    assert codes[("Gender", "UNK")] == 0 and codes[("Gender", "F")] == 1 and codes[("Gender", "m")] == 2
    coded = Fe.apply_codes(spark.createDataFrame([("x", None)], "Gender string, MemberCardLevel string"), Fe.encode_categories(users))
    assert coded.first()["Gender_code"] == 0


def test_standardize_worked_case(spark):
    df = spark.createDataFrame([(0.0, 7.0), (1.0, 7.0)], "a double, b double")
    stats = Fe.standardization_stats(df, ["a", "b"], "t")
    out = sorted((r.a, r.b) for r in Fe.standardize(df, stats, "t", ["a", "b"]).collect())
    assert out == [(-1.0, 0.0), (1.0, 0.0)]


def test_interaction_index_is_gapless(spark, mid_dir):
    inter = J.interaction_index(spark, mid_dir)
    from shopsignals.sources.storage import read_table_version

    users = read_table_version(inter.sparkSession, "user_index")
    idx = sorted(r.user_index for r in users.collect())
    assert idx == list(range(len(idx)))
    assert inter.where("label = 0").count() > 0 and inter.where("label = 1").count() > 0


def test_text_embeddings_are_unit_vectors(spark, small_dir):
    vecs = J.text_embeddings(spark, small_dir).collect()
    assert vecs and all(len(r.vector) == 384 for r in vecs)
    norms = [math.sqrt(sum(x * x for x in r.vector)) for r in vecs]
    assert all(abs(n - 1) < 1e-4 or n == 0 for n in norms)


def test_als_recommendations_unbought(spark, small_dir):
    run = J.RecsysRun(spark, small_dir)
    recs = run.als
    assert recs.count() > 0
    assert recs.join(run.bought, ["ShopMemberId", "ProductId"]).count() == 0
    assert recs.groupBy("ShopMemberId").agg(F.max("RecommendRank").alias("m")).where("m > 10").count() == 0


def test_rows_are_dealt_before_copies_are_dropped(run):
    # Dropping copies sorts rows; a task that sorted all it has read would need memory for all of it.
    for rows in (run.hits.select("ShopMemberId", "behavior_text"), run.lines):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange", 1)[1]

"""Reference SQL (DuckDB dialect) stating what the recommender jobs return."""

from __future__ import annotations

from shopsignals.plans.hesitation_sql import nid, tw
from shopsignals.plans.ingest_sql import CLEAN_MEMBERS_SELECT, SHOP_LINES_CTES
from shopsignals.plans.relation_sql import RULE_LINE_CTES

SPLIT_CTES = f"""{SHOP_LINES_CTES},
t AS (SELECT * FROM sl WHERE order_time IS NOT NULL),
c AS (SELECT make_timestamp(CAST(floor(quantile_cont(epoch_us(order_time), 0.8)) AS BIGINT)) AS cutoff FROM t),
train AS (SELECT t.* FROM t, c WHERE t.order_time <= c.cutoff),
test AS (SELECT t.* FROM t, c WHERE t.order_time > c.cutoff),
asof_t AS (SELECT max(order_time) AS as_of FROM train),
mem AS (SELECT * FROM ({CLEAN_MEMBERS_SELECT}) WHERE ShopId = (SELECT s FROM shop)),
shop_hits AS (
  SELECT DISTINCT ON (hit_seq) hit_seq, {nid('ShopMemberId')} AS ShopMemberId, Behavior
  FROM behavior_hits WHERE {tw('ShopId')} = (SELECT s FROM shop) AND {nid('ShopMemberId')} IS NOT NULL
),
funnel AS (
  SELECT ShopMemberId,
    count(*) FILTER (WHERE Behavior = 'ViewProduct') AS view_count,
    count(*) FILTER (WHERE Behavior = 'Search') AS search_count,
    count(*) FILTER (WHERE Behavior = 'AddToCart') AS cart_count,
    count(*) FILTER (WHERE Behavior = 'Checkout') AS checkout_count,
    count(*) FILTER (WHERE Behavior = 'Purchase') AS purchase_event_count
  FROM shop_hits GROUP BY ShopMemberId
),
funnel_rates AS (
  SELECT *,
    CASE WHEN cart_count > 0 THEN purchase_event_count / cart_count ELSE 0.0 END AS cart_to_purchase_rate,
    CASE WHEN checkout_count > 0 THEN purchase_event_count / checkout_count ELSE 0.0 END AS checkout_to_purchase_rate,
    CASE WHEN view_count > 0 THEN cart_count / view_count ELSE 0.0 END AS view_to_cart_rate
  FROM funnel
),
universe AS (SELECT ShopMemberId FROM mem UNION SELECT ShopMemberId FROM train),
orders AS (
  SELECT ShopMemberId, max(order_time) AS last_order, count(DISTINCT TradesGroupCode) AS purchase_count,
         sum(SubtotalSalesAmount) AS total_spending
  FROM train GROUP BY ShopMemberId
),
uf AS (
  SELECT u.ShopMemberId, coalesce(m.Gender, 'UNK') AS Gender, coalesce(m.MemberCardLevel, 'UNK') AS MemberCardLevel,
    coalesce(round_even(floor((epoch_ms((SELECT as_of FROM asof_t)) - epoch_ms(CAST(m.Birthday AS TIMESTAMP))) / 86400000) / 365.25, 2), -1.0) AS Age,
    coalesce(m.IsAppInstalled, 0.0) AS IsAppInstalled, coalesce(m.IsEnableEmail, 0.0) AS IsEnableEmail,
    coalesce(m.IsEnablePushNotification, 0.0) AS IsEnablePushNotification,
    CAST(coalesce(floor((epoch_ms((SELECT as_of FROM asof_t)) - epoch_ms(o.last_order)) / 86400000), 0) AS BIGINT) AS last_purchase_gap,
    coalesce(o.purchase_count, 0) AS purchase_count, coalesce(o.total_spending, 0.0) AS total_spending,
    coalesce(f.view_count, 0) AS view_count, coalesce(f.search_count, 0) AS search_count,
    coalesce(f.cart_count, 0) AS cart_count, coalesce(f.checkout_count, 0) AS checkout_count,
    coalesce(f.purchase_event_count, 0) AS purchase_event_count,
    coalesce(f.cart_to_purchase_rate, 0.0) AS cart_to_purchase_rate,
    coalesce(f.checkout_to_purchase_rate, 0.0) AS checkout_to_purchase_rate,
    coalesce(f.view_to_cart_rate, 0.0) AS view_to_cart_rate
  FROM universe u LEFT JOIN mem m USING (ShopMemberId) LEFT JOIN orders o USING (ShopMemberId)
  LEFT JOIN funnel_rates f USING (ShopMemberId)
),
directory AS (
  SELECT SalePageId, {tw("coalesce(p.SalePageTitle, '') || ' ' || coalesce(p.SaleProductDescShortContent, '')")} AS text
  FROM (
    SELECT SalePageId, arg_max({{'SalePageTitle': SalePageTitle, 'SaleProductDescShortContent': SaleProductDescShortContent}}, updated_at) AS p
    FROM (SELECT {nid('SalePageId')} AS SalePageId, {nid('ShopId')} AS ShopId, SalePageTitle, SaleProductDescShortContent, updated_at FROM sale_pages)
    WHERE ShopId = (SELECT s FROM shop) AND SalePageId IS NOT NULL GROUP BY SalePageId
  )
),
pf AS (
  SELECT s.ProductId, s.purchase_count, s.avg_price, mp.SalePageId, coalesce(d.text, '') AS text
  FROM (SELECT ProductId, count(*) AS purchase_count, avg(coalesce(UnitPrice, 0.0)) AS avg_price FROM train GROUP BY ProductId) s
  LEFT JOIN (
    SELECT ProductId, SalePageId FROM (
      SELECT ProductId, SalePageId, row_number() OVER (PARTITION BY ProductId ORDER BY count(*) DESC, SalePageId) AS k
      FROM train WHERE SalePageId IS NOT NULL GROUP BY ProductId, SalePageId
    ) WHERE k = 1
  ) mp USING (ProductId)
  LEFT JOIN directory d ON d.SalePageId = mp.SalePageId
),
pos AS (SELECT DISTINCT ShopMemberId, ProductId FROM train),
popular AS (
  SELECT ShopMemberId, CAST(r AS INTEGER) AS RecommendRank, ProductId, CAST(purchase_count AS DOUBLE) AS Score FROM (
    SELECT u.ShopMemberId, p.ProductId, p.purchase_count,
           row_number() OVER (PARTITION BY u.ShopMemberId ORDER BY p.purchase_count DESC, p.ProductId) AS r
    FROM uf u, pf p
    WHERE NOT EXISTS (SELECT 1 FROM pos b WHERE b.ShopMemberId = u.ShopMemberId AND b.ProductId = p.ProductId)
  ) WHERE r <= 10
),
truth AS (SELECT DISTINCT ShopMemberId, ProductId FROM test),
pm AS (
  SELECT r.ShopMemberId,
    sum(CASE WHEN t.ProductId IS NOT NULL THEN 1 ELSE 0 END) AS hits,
    sum(CASE WHEN t.ProductId IS NOT NULL THEN 1.0 / log2(r.RecommendRank + 1) ELSE 0.0 END) AS dcg
  FROM popular r LEFT JOIN truth t USING (ShopMemberId, ProductId)
  GROUP BY r.ShopMemberId
),
pm2 AS (
  SELECT pm.*, n.n_truth,
    (SELECT sum(1.0 / log2(i + 1)) FROM range(1, least(n.n_truth, 10) + 1) g(i)) AS idcg
  FROM pm JOIN (SELECT ShopMemberId, count(*) AS n_truth FROM truth GROUP BY ShopMemberId) n USING (ShopMemberId)
)"""

MEMBER_UNIVERSE_SQL = f"""WITH {SPLIT_CTES}
SELECT ShopMemberId, true AS in_member_table FROM (SELECT DISTINCT ShopMemberId FROM mem)
UNION ALL
SELECT ShopMemberId, false FROM (SELECT DISTINCT ShopMemberId FROM sl) WHERE ShopMemberId NOT IN (SELECT ShopMemberId FROM mem)"""

RFM_SUMMARY_SQL = f"""WITH {SPLIT_CTES},
latest AS (SELECT max(order_time) AS a FROM sl)
SELECT ShopMemberId,
  CAST(floor((epoch_ms((SELECT a FROM latest)) - epoch_ms(max(order_time))) / 86400000) AS BIGINT) AS recency_days,
  count(DISTINCT TradesGroupCode) AS frequency, coalesce(sum(SubtotalSalesAmount), 0.0) AS spend
FROM sl WHERE order_time IS NOT NULL AND order_time <= (SELECT a FROM latest)
GROUP BY ShopMemberId"""

BEHAVIOR_FUNNEL_SQL = f"""WITH {SPLIT_CTES}
SELECT ShopMemberId, view_count, search_count, cart_count, checkout_count, purchase_event_count,
       cart_to_purchase_rate, checkout_to_purchase_rate, view_to_cart_rate
FROM funnel_rates"""

USER_FEATURES_SQL = f"""WITH {SPLIT_CTES}
SELECT * FROM uf"""

PRODUCT_FEATURES_SQL = f"""WITH {SPLIT_CTES}
SELECT * FROM pf"""

POSITIVE_INTERACTIONS_SQL = f"""WITH {SPLIT_CTES}
SELECT ShopMemberId, ProductId, 1 AS label FROM pos"""

CATEGORY_ENCODING_SQL = f"""WITH {SPLIT_CTES}
SELECT 'Gender' AS column_name, value, CAST(dense_rank() OVER (ORDER BY value) AS INTEGER) AS code
FROM (SELECT DISTINCT Gender AS value FROM uf WHERE Gender <> 'UNK')
UNION ALL SELECT 'Gender', 'UNK', 0
UNION ALL
SELECT 'MemberCardLevel', value, CAST(dense_rank() OVER (ORDER BY value) AS INTEGER)
FROM (SELECT DISTINCT MemberCardLevel AS value FROM uf WHERE MemberCardLevel <> 'UNK')
UNION ALL SELECT 'MemberCardLevel', 'UNK', 0"""


def _stats(table: str, source: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, avg(CAST({c} AS DOUBLE)) AS mean, "
            f"CASE WHEN coalesce(stddev_pop(CAST({c} AS DOUBLE)), 0) = 0 THEN 1.0 ELSE stddev_pop(CAST({c} AS DOUBLE)) END AS std "
            f"FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


_USER_NUM = [
    "Age", "IsAppInstalled", "IsEnableEmail", "IsEnablePushNotification", "last_purchase_gap", "purchase_count",
    "total_spending", "view_count", "search_count", "cart_count", "checkout_count", "purchase_event_count",
    "cart_to_purchase_rate", "checkout_to_purchase_rate", "view_to_cart_rate",
]

FEATURE_STANDARDIZATION_SQL = f"""WITH {SPLIT_CTES}
{_stats('user_features', 'uf', _USER_NUM)}
UNION ALL
{_stats('product_features', 'pf', ['purchase_count', 'avg_price'])}"""

POPULAR_RECOMMENDATIONS_SQL = f"""WITH {SPLIT_CTES}
SELECT * FROM popular"""

RANKING_METRICS_SQL = f"""WITH {SPLIT_CTES},
agg AS (
  SELECT count(*) AS members,
    coalesce(avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END), 0.0) AS HitRate,
    coalesce(avg(hits / 10.0), 0.0) AS Precision,
    coalesce(avg(hits / n_truth), 0.0) AS Recall,
    coalesce(avg(dcg / idcg), 0.0) AS NDCG
  FROM pm2
)
SELECT 'HitRate' AS metric, 10 AS k, members, HitRate AS value FROM agg
UNION ALL SELECT 'Precision', 10, members, Precision FROM agg
UNION ALL SELECT 'Recall', 10, members, Recall FROM agg
UNION ALL SELECT 'NDCG', 10, members, NDCG FROM agg"""

BUNDLE_RECOMMENDATIONS_SQL = f"""WITH {SPLIT_CTES},
rel AS (WITH {RULE_LINE_CTES} SELECT * FROM relations),
top AS (
  SELECT * FROM (
    SELECT target_product_id, complementary_product_id, lift, confidence,
           row_number() OVER (PARTITION BY target_product_id ORDER BY confidence DESC, complementary_product_id) AS cr
    FROM rel
  ) WHERE cr <= 3
)
SELECT p.ShopMemberId, p.ProductId AS MainProduct, t.complementary_product_id AS BundleProduct,
       p.RecommendRank AS rank, CAST(t.cr AS INTEGER) AS complement_rank, p.Score AS RecommendationScore,
       t.lift AS Lift, t.confidence AS Confidence
FROM popular p JOIN top t ON t.target_product_id = p.ProductId"""

MEMBER_MAIN_PRODUCTS_SQL = f"""WITH {SPLIT_CTES},
rel AS (WITH {RULE_LINE_CTES} SELECT * FROM relations),
top AS (
  SELECT * FROM (
    SELECT target_product_id, complementary_product_id,
           row_number() OVER (PARTITION BY target_product_id ORDER BY confidence DESC, complementary_product_id) AS cr
    FROM rel
  ) WHERE cr <= 3
),
b AS (SELECT p.ShopMemberId, p.ProductId AS MainProduct, p.RecommendRank AS rank, t.cr FROM popular p JOIN top t ON t.target_product_id = p.ProductId),
f AS (SELECT ShopMemberId, MainProduct, min(rank) AS r FROM b GROUP BY ALL)
SELECT ShopMemberId, CAST(row_number() OVER (PARTITION BY ShopMemberId ORDER BY r, MainProduct) AS INTEGER) AS position, MainProduct
FROM f"""

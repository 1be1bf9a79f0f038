"""Reference SQL (DuckDB dialect) stating what the exploration jobs return."""

from __future__ import annotations

from shopsignals.plans.hesitation_sql import SHOP_CTE, nid, tw
from shopsignals.plans.ingest_sql import wall

PERIOD_CTES = f"""{SHOP_CTE},
pl AS (
  SELECT * FROM (
    SELECT export_seq, {nid('ShopMemberId')} AS ShopMemberId, {wall('OrderDateTime')} AS order_time
    FROM (SELECT DISTINCT ON (export_seq) * FROM order_lines) WHERE {tw('ShopId')} = (SELECT s FROM shop)
  ) WHERE ShopMemberId IS NOT NULL AND order_time IS NOT NULL
),
c AS (SELECT make_timestamp(CAST(floor(quantile_cont(epoch_us(order_time), 0.8)) AS BIGINT)) AS cutoff FROM pl),
sp AS (SELECT pl.*, CASE WHEN order_time <= c.cutoff THEN 'train' ELSE 'test' END AS split FROM pl, c),
per AS (SELECT split, ShopMemberId, count(*) AS lines FROM sp GROUP BY ALL)"""

PURCHASE_SUMMARY_SQL = f"""WITH {PERIOD_CTES}
SELECT split, count(*) AS buyers, avg(lines) AS mean_lines, median(lines) AS median_lines FROM per GROUP BY split"""

DAILY_ORDER_TREND_SQL = f"""WITH {PERIOD_CTES},
daily AS (SELECT split, CAST(order_time AS DATE) AS day, count(*) AS lines FROM sp GROUP BY ALL),
spans AS (SELECT split, min(day) AS a, max(day) AS b FROM daily GROUP BY split),
days AS (SELECT split, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT d.split, d.day, coalesce(x.lines, 0) AS lines FROM days d LEFT JOIN daily x USING (split, day)"""

LINES_PER_BUYER_HISTOGRAM_SQL = f"""WITH {PERIOD_CTES},
caps AS (SELECT * FROM (VALUES ('train', 50), ('test', 20)) t(split, cap)),
kept AS (SELECT p.split, p.lines, c.cap FROM per p JOIN caps c USING (split) WHERE p.lines <= c.cap),
rng AS (
  SELECT split, cap,
    CASE WHEN min(lines) = max(lines) THEN min(lines) - 0.5 ELSE CAST(min(lines) AS DOUBLE) END AS lo,
    CASE WHEN min(lines) = max(lines) THEN max(lines) + 0.5 ELSE CAST(max(lines) AS DOUBLE) END AS hi
  FROM kept GROUP BY split, cap
),
bins AS (SELECT split, cap, lo, hi, unnest(range(1, cap + 1)) AS bin FROM rng),
placed AS (
  SELECT k.split, least(CAST(floor((k.lines - r.lo) / ((r.hi - r.lo) / r.cap)) AS INTEGER) + 1, r.cap) AS bin, count(*) AS n
  FROM kept k JOIN rng r USING (split, cap) GROUP BY ALL
)
SELECT b.split, CAST(b.bin AS INTEGER) AS bin, b.lo + (b.bin - 1) * (b.hi - b.lo) / b.cap AS lower,
       b.lo + b.bin * (b.hi - b.lo) / b.cap AS upper, coalesce(p.n, 0) AS buyers
FROM bins b LEFT JOIN placed p USING (split, bin)"""

SKU_LONG_TAIL_SQL = f"""WITH {SHOP_CTE},
sl AS (
  SELECT {nid('OuterProductSkuCode')} AS sku FROM (SELECT DISTINCT ON (export_seq) * FROM order_lines)
  WHERE {tw('ShopId')} = (SELECT s FROM shop) AND {nid('OuterProductSkuCode')} IS NOT NULL
),
c AS (SELECT sku, count(*) AS n FROM sl GROUP BY sku),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, sku) AS rk FROM c),
t AS (SELECT count(*) AS skus, coalesce(sum(n), 0) AS lines, CAST(floor(0.2 * count(*)) AS BIGINT) AS head_skus FROM r)
SELECT t.skus, t.head_skus, t.lines, CAST(coalesce((SELECT sum(n) FROM r WHERE rk <= t.head_skus), 0) AS BIGINT) AS head_lines,
       CASE WHEN t.lines > 0 THEN coalesce((SELECT sum(n) FROM r WHERE rk <= t.head_skus), 0) / t.lines ELSE 0.0 END AS head_share
FROM t"""

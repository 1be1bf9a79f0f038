"""Reference SQL (DuckDB dialect) stating what the hesitation jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names.  The shop is the busiest shop of ``behavior_hits``,
as the jobs default to.  Tests compare the Spark jobs with these queries.
"""

from __future__ import annotations

from shopsignals.functions.text import WS_CHARS

# Unicode white-space trim and the id cleanups, as DuckDB expressions.


def tw(expr: str) -> str:
    return f"trim({expr}, '{WS_CHARS}')"


def nid(expr: str) -> str:
    return f"nullif({tw(expr)}, '')"


def npage(expr: str) -> str:
    return f"nullif(regexp_replace({tw(expr)}, '\\.0$', ''), '')"


SHOP_CTE = f"""shop AS (
  SELECT s FROM (
    SELECT {nid('ShopId')} AS s, count(*) AS c FROM behavior_hits GROUP BY 1
  ) WHERE s IS NOT NULL ORDER BY c DESC, s LIMIT 1
)"""

HITS_CTE = f"""hits AS (
  SELECT DISTINCT ON (hit_seq)
    hit_seq, {nid('ShopId')} AS ShopId, {nid('ShopMemberId')} AS ShopMemberId, EventTime, HitTime,
    Behavior AS behavior_text, lower({tw('Behavior')}) AS behavior, {npage('SalePageId')} AS SalePageId,
    coalesce({tw('UTMSource')}, '') AS src, coalesce({tw('UTMMedium')}, '') AS med, src_file
  FROM behavior_hits
  WHERE {tw('ShopId')} = (SELECT s FROM shop)
)"""

CATEGORY_MAP_CTE = f"""cmap AS (
  SELECT SalePageId, arg_min(ProductCategory, row_seq) AS ProductCategory
  FROM (
    SELECT row_seq, {tw('ShopId')} AS ShopId, {nid('SalePageId')} AS SalePageId,
           {nid('ProductCategory')} AS ProductCategory
    FROM page_categories
  )
  WHERE ShopId = (SELECT s FROM shop) AND SalePageId IS NOT NULL AND ProductCategory IS NOT NULL
  GROUP BY SalePageId
)"""

SESSION_CTES = f"""{SHOP_CTE},
{HITS_CTE},
{CATEGORY_MAP_CTE},
mh AS (
  SELECT h.*, c.ProductCategory FROM hits h JOIN cmap c USING (SalePageId)
  WHERE h.ShopMemberId IS NOT NULL AND h.EventTime IS NOT NULL
),
flagged AS (
  SELECT *,
    CASE WHEN lag(EventTime) OVER w IS NULL
           OR EventTime - lag(EventTime) OVER w > 1800000
           OR floor(EventTime / 86400000) <> floor(lag(EventTime) OVER w / 86400000)
           OR src <> lag(src) OVER w OR med <> lag(med) OVER w
         THEN 1 ELSE 0 END AS is_new
  FROM mh
  WINDOW w AS (PARTITION BY src_file, ShopMemberId ORDER BY EventTime, hit_seq)
),
numbered AS (
  SELECT *, sum(is_new) OVER w AS n, row_number() OVER w AS rn
  FROM flagged
  WINDOW w AS (PARTITION BY src_file, ShopMemberId ORDER BY EventTime, hit_seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
sess AS (
  SELECT *,
    src_file || '::' || ShopId || '::' || ShopMemberId || '_s' || CAST(n AS VARCHAR) AS session_id,
    CAST(rn - max(CASE WHEN is_new = 1 THEN rn END) OVER w + 1 AS INTEGER) AS position,
    CASE WHEN lead(n) OVER w2 = n AND lead(EventTime) OVER w2 - EventTime >= 0
         THEN least(lead(EventTime) OVER w2 - EventTime, 1800000) END AS dwell_ms
  FROM numbered
  WINDOW w AS (PARTITION BY src_file, ShopMemberId ORDER BY EventTime, hit_seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY src_file, ShopMemberId ORDER BY EventTime, hit_seq)
)"""

MEMBER_SESSIONS_SQL = f"""WITH {SESSION_CTES}
SELECT hit_seq, ShopMemberId, session_id, position, SalePageId, ProductCategory, EventTime,
       CAST(dwell_ms AS DOUBLE) / 1000.0 AS dwell
FROM sess"""

HORIZONTAL_CTES = f"""{SESSION_CTES},
pp AS (
  SELECT session_id, ProductCategory, SalePageId, min(position) AS fp FROM sess GROUP BY ALL
),
pc AS (
  SELECT session_id, ProductCategory, count(*) AS pages, min(fp) AS cp FROM pp GROUP BY ALL
),
hf AS (
  SELECT s.session_id, s.ShopId, s.ShopMemberId,
         c.unique_category_count, c.unique_salepage_count, c.top_category_unique_salepage_count,
         c.hesitation_category_ids, p.hesitation_salepage_ids,
         coalesce(s.dsum, 0) AS dsum, s.dn,
         coalesce(CAST(s.dsum AS DOUBLE) / s.dn / 1000.0, 0.0) AS avg_page_stay_time
  FROM (SELECT session_id, any_value(ShopId) AS ShopId, any_value(ShopMemberId) AS ShopMemberId,
               sum(dwell_ms) AS dsum, count(dwell_ms) AS dn
        FROM sess GROUP BY session_id) s
  JOIN (SELECT session_id, count(*) AS unique_category_count, sum(pages) AS unique_salepage_count,
               max(pages) AS top_category_unique_salepage_count,
               string_agg(ProductCategory, '|' ORDER BY cp) AS hesitation_category_ids
        FROM pc GROUP BY session_id) c USING (session_id)
  JOIN (SELECT session_id, string_agg(SalePageId, '|' ORDER BY fp) AS hesitation_salepage_ids
        FROM pp GROUP BY session_id) p USING (session_id)
)"""

HORIZONTAL_HESITATION_SQL = f"""WITH {HORIZONTAL_CTES}
SELECT ShopId, ShopMemberId, session_id,
       CAST(unique_category_count AS BIGINT) AS unique_category_count,
       CAST(unique_salepage_count AS BIGINT) AS unique_salepage_count,
       CAST(top_category_unique_salepage_count AS BIGINT) AS top_category_unique_salepage_count,
       CAST(top_category_unique_salepage_count AS DOUBLE) / unique_salepage_count AS dominant_category_ratio,
       avg_page_stay_time, hesitation_category_ids, hesitation_salepage_ids
FROM hf
WHERE unique_category_count BETWEEN 1 AND 5
  AND unique_salepage_count >= 5
  AND top_category_unique_salepage_count * 4 > unique_salepage_count * 3
  AND dn > 0 AND dsum >= 15000 * dn AND dsum <= 45000 * dn"""

OVERALL_AVERAGE_STAY_SQL = f"""WITH {HORIZONTAL_CTES}
SELECT coalesce(avg(avg_page_stay_time), 0.0) AS overall_average_stay, count(*) AS sessions FROM hf"""

VERTICAL_CTES = f"""{SESSION_CTES},
vf AS (
  SELECT ShopId, ShopMemberId, session_id, SalePageId, max(EventTime) - min(EventTime) AS stay_ms,
         count(*) AS views
  FROM sess GROUP BY ALL
),
base AS (
  SELECT SalePageId, CAST(sum(stay_ms) AS DOUBLE) / count(*) / 1000.0 AS avg_product_stay, count(*) AS sample_count,
         sum(stay_ms) AS ssum
  FROM vf GROUP BY SalePageId HAVING count(*) >= 5
)"""

PRODUCT_STAY_BASELINE_SQL = f"""WITH {VERTICAL_CTES}
SELECT SalePageId, avg_product_stay, sample_count FROM base"""

VERTICAL_HESITATION_SQL = f"""WITH {VERTICAL_CTES}
SELECT v.ShopId, v.ShopMemberId, v.session_id, v.SalePageId,
       CAST(v.stay_ms AS DOUBLE) / 1000.0 AS product_stay_time, v.views AS repeated_view_count,
       b.avg_product_stay, b.avg_product_stay * 1.5 AS dynamic_threshold
FROM vf v JOIN base b USING (SalePageId)
WHERE v.stay_ms > 0 AND (v.stay_ms * b.sample_count * 2 > 3 * b.ssum OR v.views >= 3)"""

CART_CTES = f"""{SHOP_CTE},
{HITS_CTE},
cart AS (
  SELECT ShopMemberId, SalePageId, HitTime, behavior FROM hits
  WHERE ShopMemberId IS NOT NULL AND SalePageId IS NOT NULL AND HitTime IS NOT NULL
    AND behavior IN ('add', 'purchase')
),
abandoned AS (
  SELECT DISTINCT a.ShopMemberId, a.SalePageId, a.HitTime
  FROM cart a
  WHERE a.behavior = 'add' AND NOT EXISTS (
    SELECT 1 FROM cart p
    WHERE p.behavior = 'purchase' AND p.ShopMemberId = a.ShopMemberId AND p.SalePageId = a.SalePageId
      AND p.HitTime BETWEEN a.HitTime AND a.HitTime + 86400000
  )
)"""

CART_ABANDONMENT_SQL = f"""WITH {CART_CTES}
SELECT ShopMemberId, SalePageId, HitTime FROM abandoned"""

CATEGORY_MAP_SQL = f"""WITH {SHOP_CTE},
{CATEGORY_MAP_CTE}
SELECT SalePageId, ProductCategory FROM cmap"""

HESITATION_TYPES_SQL = f"""WITH {HORIZONTAL_CTES},
vf AS (
  SELECT ShopId, ShopMemberId, session_id, SalePageId, max(EventTime) - min(EventTime) AS stay_ms, count(*) AS views
  FROM sess GROUP BY ALL
),
base AS (SELECT SalePageId, count(*) AS sample_count, sum(stay_ms) AS ssum FROM vf GROUP BY SalePageId HAVING count(*) >= 5),
vt AS (
  SELECT v.ShopMemberId, v.session_id, v.SalePageId FROM vf v JOIN base b USING (SalePageId)
  WHERE v.stay_ms > 0 AND (v.stay_ms * b.sample_count * 2 > 3 * b.ssum OR v.views >= 3)
),
hz AS (
  SELECT ShopMemberId, session_id, hesitation_salepage_ids FROM hf
  WHERE unique_category_count BETWEEN 1 AND 5 AND unique_salepage_count >= 5
    AND top_category_unique_salepage_count * 4 > unique_salepage_count * 3
    AND dn > 0 AND dsum >= 15000 * dn AND dsum <= 45000 * dn
),
cart AS (
  SELECT ShopMemberId, SalePageId, HitTime, behavior FROM hits
  WHERE ShopMemberId IS NOT NULL AND SalePageId IS NOT NULL AND HitTime IS NOT NULL AND behavior IN ('add', 'purchase')
),
abandoned AS (
  SELECT DISTINCT a.ShopMemberId, a.SalePageId, a.HitTime FROM cart a
  WHERE a.behavior = 'add' AND NOT EXISTS (
    SELECT 1 FROM cart p WHERE p.behavior = 'purchase' AND p.ShopMemberId = a.ShopMemberId
      AND p.SalePageId = a.SalePageId AND p.HitTime BETWEEN a.HitTime AND a.HitTime + 86400000)
),
style AS (
  SELECT ShopMemberId, session_id, unnest(string_split(hesitation_salepage_ids, '|')) AS page,
         unnest(range(0, len(string_split(hesitation_salepage_ids, '|')))) AS pos
  FROM hz
),
r AS (
  SELECT ShopMemberId, 1 AS prio, session_id AS k1, CAST(pos AS BIGINT) AS k2, '' AS k3, page FROM style
  UNION ALL SELECT ShopMemberId, 2, '', HitTime, SalePageId, SalePageId FROM abandoned
  UNION ALL SELECT ShopMemberId, 3, session_id, 0, SalePageId, SalePageId FROM vt
),
win AS (SELECT ShopMemberId, min(prio) AS w FROM r GROUP BY ShopMemberId),
firsts AS (
  SELECT * FROM (
    SELECT r.ShopMemberId, r.page, r.k1, r.k2, r.k3,
           row_number() OVER (PARTITION BY r.ShopMemberId, r.page ORDER BY r.k1, r.k2, r.k3) AS rn
    FROM r JOIN win USING (ShopMemberId) WHERE r.prio = win.w AND r.page IS NOT NULL AND r.page <> ''
  ) WHERE rn = 1
)
SELECT w.ShopMemberId,
  CASE w.w WHEN 1 THEN '款式猶豫' WHEN 2 THEN '價格猶豫' ELSE '規格猶豫' END AS hesitation_type,
  coalesce((SELECT list(f.page ORDER BY f.k1, f.k2, f.k3, f.page) FROM firsts f WHERE f.ShopMemberId = w.ShopMemberId), []) AS pages
FROM win w"""

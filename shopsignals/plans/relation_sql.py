"""Reference SQL (DuckDB dialect) stating what the relation mining jobs return.

Pair counts here come from a self-join of basket items, the plain statement
of the definition; the Spark job counts them from co-occurrence matrices.
"""

from __future__ import annotations

from shopsignals.plans.hesitation_sql import SHOP_CTE, nid, npage, tw

RULE_LINE_CTES = f"""{SHOP_CTE},
ol AS (SELECT DISTINCT ON (export_seq) * FROM order_lines),
rl AS (
  SELECT export_seq, TradesGroupCode, {nid('OuterProductSkuCode')} AS sku, {npage('SalePageId')} AS SalePageId,
         CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
         CASE WHEN regexp_full_match(OrderDateTime, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
              THEN try_cast(OrderDateTime AS TIMESTAMP) END AS order_time
  FROM ol
  WHERE {tw('ShopId')} = (SELECT s FROM shop) AND StatusDef = 'Finish' AND {nid('OuterProductSkuCode')} IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY order_time NULLS LAST, TradesGroupCode NULLS LAST, sku, export_seq) AS rn,
         count(*) OVER () AS n
  FROM rl
),
tl AS (SELECT * FROM ranked WHERE rn <= floor(0.8 * n)),
split AS (SELECT min(order_time) AS split_time FROM ranked WHERE rn > floor(0.8 * n)),
baskets AS (
  SELECT TradesGroupCode, list_sort(list(sku)) AS skus, count(*) AS lines
  FROM tl WHERE TradesGroupCode IS NOT NULL GROUP BY TradesGroupCode HAVING count(*) >= 2
),
entries AS (SELECT TradesGroupCode, unnest(skus) AS sku FROM baskets),
top_skus AS (
  SELECT sku FROM (SELECT sku, count(*) AS c FROM entries GROUP BY sku) ORDER BY c DESC, sku LIMIT 500
),
restricted AS (
  SELECT TradesGroupCode, list_sort(list(sku)) AS skus
  FROM entries WHERE sku IN (SELECT sku FROM top_skus)
  GROUP BY TradesGroupCode HAVING count(*) >= 2
),
items AS (SELECT DISTINCT TradesGroupCode, unnest(skus) AS sku FROM restricted),
nb AS (SELECT count(*) AS N FROM restricted),
ic AS (SELECT sku, count(*) AS n FROM items GROUP BY sku),
pc AS (
  SELECT a.sku AS antecedent, b.sku AS consequent, count(*) AS n_ab
  FROM items a JOIN items b ON a.TradesGroupCode = b.TradesGroupCode AND a.sku <> b.sku
  GROUP BY ALL
),
rules AS (
  SELECT pc.antecedent, pc.consequent, pc.n_ab AS pair_count,
         CAST(pc.n_ab AS DOUBLE) / nb.N AS support,
         CAST(pc.n_ab AS DOUBLE) / x.n AS confidence,
         CAST(pc.n_ab AS DOUBLE) * nb.N / (CAST(x.n AS DOUBLE) * y.n) AS lift
  FROM pc JOIN ic x ON x.sku = pc.antecedent JOIN ic y ON y.sku = pc.consequent, nb
  WHERE CAST(pc.n_ab AS DOUBLE) / nb.N >= 0.001 AND pc.n_ab * nb.N >= x.n * y.n
),
first_page AS (
  SELECT sku, arg_min(SalePageId, export_seq) AS SalePageId FROM rl WHERE SalePageId IS NOT NULL GROUP BY sku
),
price_counts AS (SELECT sku, UnitPrice, count(*) AS lines FROM rl WHERE UnitPrice IS NOT NULL GROUP BY ALL),
modal_price AS (
  SELECT sku, UnitPrice AS price, lines FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY lines DESC, UnitPrice) AS k FROM price_counts
  ) WHERE k = 1
),
directory AS (
  SELECT SalePageId, arg_max(SalePageTitle, updated_at) AS title FROM (
    SELECT {nid('SalePageId')} AS SalePageId, {nid('ShopId')} AS ShopId, SalePageTitle, updated_at FROM sale_pages
  ) WHERE ShopId = (SELECT s FROM shop) AND SalePageId IS NOT NULL GROUP BY SalePageId
),
dim AS (
  SELECT s.sku, f.SalePageId, m.price, d.title
  FROM (SELECT sku FROM first_page UNION SELECT sku FROM modal_price) s
  LEFT JOIN first_page f USING (sku) LEFT JOIN modal_price m USING (sku) LEFT JOIN directory d ON d.SalePageId = f.SalePageId
),
enriched AS (
  SELECT r.antecedent AS target_product_id, r.consequent AS complementary_product_id,
         t.SalePageId AS target_salepage_id, c.SalePageId AS complementary_salepage_id,
         t.title AS target_title, c.title AS complementary_title, t.price AS target_price,
         c.price AS complementary_price, r.confidence, r.lift, r.support
  FROM rules r LEFT JOIN dim t ON t.sku = r.antecedent LEFT JOIN dim c ON c.sku = r.consequent
),
after_same AS (
  SELECT * FROM enriched
  WHERE target_salepage_id IS NULL OR complementary_salepage_id IS NULL OR target_salepage_id <> complementary_salepage_id
),
after_gift AS (
  SELECT * FROM after_same
  WHERE NOT starts_with(coalesce(target_title, ''), '【滿額贈】')
    AND NOT starts_with(coalesce(complementary_title, ''), '【滿額贈】')
),
relations AS (
  SELECT target_product_id, complementary_product_id, target_salepage_id, complementary_salepage_id,
         target_title, complementary_title, target_price, complementary_price,
         confidence * ln(lift) AS score, confidence, lift, support
  FROM after_gift WHERE complementary_price > 0
)"""

TRAINING_BASKETS_SQL = f"""WITH {RULE_LINE_CTES}
SELECT TradesGroupCode, skus, lines, (SELECT split_time FROM split) AS split_time FROM baskets"""

TOP_PRODUCT_BASKETS_SQL = f"""WITH {RULE_LINE_CTES}
SELECT TradesGroupCode, skus FROM restricted"""

PAIR_RULES_SQL = f"""WITH {RULE_LINE_CTES}
SELECT antecedent, consequent, pair_count, support, confidence, lift FROM rules"""

SKU_FIRST_PAGE_SQL = f"""WITH {RULE_LINE_CTES}
SELECT sku, SalePageId FROM first_page"""

SKU_MODAL_PRICE_SQL = f"""WITH {RULE_LINE_CTES}
SELECT sku, price, lines FROM modal_price"""

PRODUCT_RELATIONS_SQL = f"""WITH {RULE_LINE_CTES}
SELECT * FROM relations"""

TOP_COMPLEMENTS_SQL = f"""WITH {RULE_LINE_CTES}
SELECT target_product_id, CAST(rank AS INTEGER) AS rank, complementary_product_id, confidence, lift FROM (
  SELECT *, row_number() OVER (PARTITION BY target_product_id ORDER BY confidence DESC, complementary_product_id)
         AS rank
  FROM relations
) WHERE rank <= 3"""

RULE_COVERAGE_SQL = f"""WITH {RULE_LINE_CTES},
t AS (SELECT DISTINCT target_product_id AS sku FROM relations),
c AS (SELECT DISTINCT complementary_product_id AS sku FROM relations)
SELECT (SELECT count(*) FROM relations) AS rules,
       (SELECT count(*) FROM t) AS targets,
       (SELECT count(*) FROM c) AS complements,
       (SELECT count(*) FROM (SELECT sku FROM t UNION SELECT sku FROM c)) AS either,
       (SELECT count(*) FROM (SELECT sku FROM t INTERSECT SELECT sku FROM c)) AS both,
       (SELECT count(*) FROM relations WHERE target_salepage_id = complementary_salepage_id) AS same_page_rules,
       (SELECT count(*) FROM relations
         WHERE target_salepage_id IS NOT NULL AND complementary_salepage_id IS NOT NULL) AS paged_rules"""

RELATION_STAGE_COUNTS_SQL = f"""WITH {RULE_LINE_CTES}
SELECT * FROM (VALUES
  ('rule_lines', (SELECT count(*) FROM rl)),
  ('training_lines', (SELECT count(*) FROM tl)),
  ('baskets', (SELECT count(*) FROM baskets)),
  ('restricted_baskets', (SELECT count(*) FROM restricted)),
  ('pair_rules', (SELECT count(*) FROM rules)),
  ('after_same_page', (SELECT count(*) FROM after_same)),
  ('after_gift', (SELECT count(*) FROM after_gift)),
  ('after_free_complement', (SELECT count(*) FROM relations))
) AS t(stage, rows)"""

PAGE_DIRECTORY_SQL = f"""SELECT SalePageId, p.ShopId, p.SalePageTitle, p.SaleProductDescShortContent,
       {tw("coalesce(p.SalePageTitle, '') || ' ' || coalesce(p.SaleProductDescShortContent, '')")} AS text
FROM (
  SELECT SalePageId, arg_max({{'ShopId': ShopId, 'SalePageTitle': SalePageTitle,
                               'SaleProductDescShortContent': SaleProductDescShortContent}}, updated_at) AS p
  FROM (SELECT {nid('SalePageId')} AS SalePageId, {nid('ShopId')} AS ShopId, SalePageTitle,
               SaleProductDescShortContent, updated_at FROM sale_pages)
  WHERE SalePageId IS NOT NULL GROUP BY SalePageId
)"""

OFFER_CTES = f"""{RULE_LINE_CTES},
sides AS (
  SELECT target_product_id AS pid, target_title AS title, target_price AS price, score, target_product_id AS t,
         complementary_product_id AS c, 0 AS side FROM relations
  UNION ALL
  SELECT complementary_product_id, complementary_title, complementary_price, score, target_product_id,
         complementary_product_id, 1 FROM relations
),
titles AS (
  SELECT p.pid AS ProductId, coalesce(x.title, p.pid) AS title
  FROM (SELECT DISTINCT pid FROM sides) p
  LEFT JOIN (
    SELECT pid, title FROM (
      SELECT pid, title, row_number() OVER (PARTITION BY pid ORDER BY score DESC, t, c, side) AS rn
      FROM sides WHERE title IS NOT NULL
    ) WHERE rn = 1
  ) x USING (pid)
),
prices AS (
  SELECT pid AS ProductId, price FROM (
    SELECT pid, price, row_number() OVER (PARTITION BY pid ORDER BY score DESC, t, c, side) AS rn
    FROM sides WHERE price IS NOT NULL
  ) WHERE rn = 1
),
pranked AS (
  SELECT *, row_number() OVER (PARTITION BY target_salepage_id
                               ORDER BY score DESC, target_product_id, complementary_product_id) AS rn
  FROM relations
  WHERE target_title IS NOT NULL AND complementary_title IS NOT NULL AND target_salepage_id IS NOT NULL
),
pages AS (
  SELECT target_salepage_id AS SalePageId,
    max(target_title) FILTER (WHERE rn = 1) AS title,
    max(target_product_id) FILTER (WHERE rn = 1) AS ProductId,
    max(target_price) FILTER (WHERE rn = 1) AS price,
    count(*) AS rule_count,
    list(complementary_product_id ORDER BY rn) AS complements,
    max(complementary_product_id) FILTER (WHERE rn = 1) AS best_complement,
    max(score) FILTER (WHERE rn = 1) AS best_score
  FROM pranked GROUP BY target_salepage_id
)"""

PRODUCT_TITLES_SQL = f"""WITH {OFFER_CTES}
SELECT ProductId, title FROM titles"""

PRODUCT_PRICES_SQL = f"""WITH {OFFER_CTES}
SELECT ProductId, price FROM prices"""

PAGE_CATALOG_SQL = f"""WITH {OFFER_CTES}
SELECT * FROM pages"""

GLOBAL_FALLBACK_OFFER_SQL = f"""WITH {OFFER_CTES}
SELECT p.SalePageId, p.title, p.ProductId, p.price, p.best_complement, t.title AS best_complement_title,
       pr.price AS best_complement_price, p.best_score
FROM pages p LEFT JOIN titles t ON t.ProductId = p.best_complement LEFT JOIN prices pr ON pr.ProductId = p.best_complement
ORDER BY p.best_score DESC, p.ProductId, p.best_complement
LIMIT 1"""

RELATION_CATALOG_SQL = f"""WITH {RULE_LINE_CTES},
by_target AS (
  SELECT *, row_number() OVER (PARTITION BY target_product_id ORDER BY score DESC, complementary_product_id) AS rn
  FROM relations
)
SELECT target_product_id, max(target_title) FILTER (WHERE rn = 1) AS target_title,
       list(complementary_product_id ORDER BY rn) AS complements, count(*) AS complement_count,
       max(complementary_product_id) FILTER (WHERE rn = 1) AS best, max(score) FILTER (WHERE rn = 1) AS best_score
FROM by_target GROUP BY target_product_id"""

"""Reference SQL (DuckDB dialect) stating what the ingest jobs return."""

from __future__ import annotations

from shopsignals.plans.hesitation_sql import SHOP_CTE, nid, npage, tw


def wall(expr: str) -> str:
    """Wall-clock text to a zone-less timestamp; anything else is null."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
        f"THEN try_cast({expr} AS TIMESTAMP) END"
    )


def finite(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


CLEAN_HITS_SQL = f"""SELECT DISTINCT ON (hit_seq)
  hit_seq, {nid('ShopId')} AS ShopId, {nid('ShopMemberId')} AS ShopMemberId,
  epoch_ms(EventTime) AS event_time, epoch_ms(HitTime) AS hit_time, lower({tw('Behavior')}) AS behavior,
  {npage('SalePageId')} AS SalePageId, {nid('UTMSource')} AS UTMSource, {nid('UTMMedium')} AS UTMMedium,
  {finite('UnitPrice')} AS UnitPrice, {finite('Qty')} AS Qty, {finite('TotalSalesAmount')} AS TotalSalesAmount,
  src_file
FROM behavior_hits
WHERE {nid('ShopId')} IS NOT NULL AND {nid('ShopMemberId')} IS NOT NULL AND EventTime IS NOT NULL"""

HIT_FILE_AUDIT_SQL = f"""SELECT src_file, count(*) AS rows, count(*) - count(DISTINCT hit_seq) AS repeats,
  count(*) FILTER (WHERE {nid('ShopMemberId')} IS NULL) AS no_member,
  count(*) FILTER (WHERE EventTime IS NULL) AS no_event_time,
  count(*) FILTER (WHERE {nid('SalePageId')} IS NULL) AS no_page,
  count(*) FILTER (WHERE HitTime - EventTime > 3600000) AS late,
  min(HitTime) AS first_hit, max(HitTime) AS last_hit
FROM behavior_hits GROUP BY src_file"""

CLEAN_LINES_CTE = f"""cl AS (
  SELECT export_seq, {nid('ShopId')} AS ShopId, {nid('ShopMemberId')} AS ShopMemberId, TradesGroupCode,
         coalesce({nid('OuterProductSkuCode')}, {nid('ProductSkuCode')}) AS ProductId,
         {npage('SalePageId')} AS SalePageId, {wall('OrderDateTime')} AS order_time,
         {wall('OrderFinishDateTime')} AS finish_time, Qty, UnitPrice, SubtotalSalesAmount, SubtotalPrice
  FROM (SELECT DISTINCT ON (export_seq) * FROM order_lines)
  WHERE StatusDef = 'Finish' AND {nid('ShopMemberId')} IS NOT NULL
    AND coalesce({nid('OuterProductSkuCode')}, {nid('ProductSkuCode')}) IS NOT NULL
)"""

CLEAN_ORDER_LINES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT * FROM cl WHERE ShopId IS NOT NULL"""


def flag(c: str) -> str:
    return f"CASE WHEN {tw(c)} = '1' THEN 1.0 ELSE 0.0 END AS {c}"


CLEAN_MEMBERS_SELECT = f"""SELECT DISTINCT ON (ShopId, ShopMemberId) * FROM (
  SELECT {nid('ShopId')} AS ShopId, {nid('ShopMemberId')} AS ShopMemberId,
         coalesce({nid('Gender')}, 'UNK') AS Gender, coalesce({nid('MemberCardLevel')}, 'UNK') AS MemberCardLevel,
         CASE WHEN regexp_full_match(Birthday, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast(Birthday AS DATE) END AS Birthday,
         {wall('RegisterDateTime')} AS RegisterDateTime, {wall('FirstAppOpenDateTime')} AS FirstAppOpenDateTime,
         {wall('LastAppOpenDateTime')} AS LastAppOpenDateTime,
         {flag('IsAppInstalled')}, {flag('IsEnableEmail')}, {flag('IsEnablePushNotification')},
         {flag('IsEnableShortMessage')}
  FROM shop_members
) WHERE ShopId IS NOT NULL AND ShopMemberId IS NOT NULL"""

CLEAN_MEMBERS_SQL = CLEAN_MEMBERS_SELECT


def _unit_block(table: str, column: str, order: str, parsed_text: bool) -> str:
    parse_ms = f"epoch_ms(try_cast(v AS BIGINT))"
    parse_s = f"to_timestamp(try_cast(v AS BIGINT))"
    parse_text = wall("v")
    return f"""SELECT '{table}.{column}' AS column_name, u.unit,
  count(*) FILTER (WHERE p IS NOT NULL) AS parsed,
  count(*) FILTER (WHERE p IS NULL) AS failed
FROM (
  SELECT CASE WHEN count(*) FILTER (WHERE regexp_full_match(v, '\\d{{13}}')) >= 0.8 * count(*) AND count(*) > 0 THEN 'ms'
              WHEN count(*) FILTER (WHERE regexp_full_match(v, '\\d{{10}}')) >= 0.8 * count(*) AND count(*) > 0 THEN 's'
              ELSE 'text' END AS unit
  FROM (SELECT CAST({column} AS VARCHAR) AS v FROM {table} WHERE {column} IS NOT NULL ORDER BY {order} LIMIT 1000)
) u, (SELECT CAST({column} AS VARCHAR) AS v FROM {table} WHERE {column} IS NOT NULL) x,
LATERAL (SELECT CASE u.unit WHEN 'ms' THEN {parse_ms} WHEN 's' THEN {parse_s} ELSE {parse_text} END AS p)
GROUP BY u.unit"""


TIME_UNIT_DETECTION_SQL = "\nUNION ALL\n".join(
    [
        _unit_block("behavior_hits", "EventTime", "hit_seq", False),
        _unit_block("behavior_hits", "HitTime", "hit_seq", False),
        _unit_block("order_lines", "OrderDateTime", "export_seq", True),
        _unit_block("order_lines", "OrderFinishDateTime", "export_seq", True),
    ]
)

SHOP_LINES_CTES = f"""{SHOP_CTE},
{CLEAN_LINES_CTE},
sl AS (SELECT * FROM cl WHERE ShopId = (SELECT s FROM shop))"""

QUANTILE_TIME_SPLIT_SQL = f"""WITH {SHOP_LINES_CTES},
t AS (SELECT * FROM sl WHERE order_time IS NOT NULL),
c AS (SELECT make_timestamp(CAST(floor(quantile_cont(epoch_us(order_time), 0.8)) AS BIGINT)) AS cutoff FROM t)
SELECT export_seq, CASE WHEN order_time <= c.cutoff THEN 'train' ELSE 'test' END AS split, c.cutoff
FROM t, c"""

CUTOFF_TIME_SPLIT_SQL = f"""WITH {SHOP_LINES_CTES},
h AS (
  SELECT DISTINCT ON (hit_seq) hit_seq, epoch_ms(coalesce(EventTime, HitTime)) AS t
  FROM behavior_hits
  WHERE {tw('ShopId')} = (SELECT s FROM shop) AND {nid('ShopMemberId')} IS NOT NULL AND EventTime IS NOT NULL
)
SELECT 'order_lines' AS source, export_seq AS seq,
       CASE WHEN order_time <= TIMESTAMP '2023-10-23 12:59:04.377' THEN 'train' ELSE 'test' END AS split
FROM sl WHERE order_time IS NOT NULL
UNION ALL
SELECT 'behavior_hits', hit_seq, CASE WHEN t <= TIMESTAMP '2023-10-23 12:59:04.377' THEN 'train' ELSE 'test' END
FROM h WHERE t IS NOT NULL"""

DAILY_HITS_SQL = f"""SELECT ShopId, day, behavior, count(*) AS hits FROM (
  SELECT DISTINCT ON (hit_seq) {nid('ShopId')} AS ShopId, CAST(epoch_ms(EventTime) AS DATE) AS day,
         coalesce(nullif(lower({tw('Behavior')}), ''), 'unknown') AS behavior
  FROM behavior_hits WHERE {nid('ShopId')} IS NOT NULL AND EventTime IS NOT NULL
) GROUP BY ALL"""

"""Reference SQL (DuckDB dialect) stating what the payload and reply jobs return."""

from __future__ import annotations

from shopsignals.plans.hesitation_sql import tw

WEATHER_NOW_SQL = """SELECT payload_id, city, as_of,
  json_extract_string(body, '$.records.location[0].locationName') AS location_name,
  (SELECT json_extract_string(e, '$.time[0].parameter.parameterName')
     FROM (SELECT unnest(CAST(json_extract(body, '$.records.location[0].weatherElement') AS JSON[])) AS e)
     WHERE json_extract_string(e, '$.elementName') = 'Wx' LIMIT 1) AS weather_text
FROM context_payloads WHERE dataset_id = 'weather' AND json_valid(body)"""

GENERATED_COPY_SQL = f"""WITH r AS (
  SELECT response_id, ShopMemberId, json_valid(body) AS ok,
    CASE WHEN json_valid(body) THEN coalesce(array_to_string(
      flatten(list_transform(coalesce(CAST(json_extract(body, '$.candidates') AS JSON[]), []),
        lambda c: list_transform(coalesce(CAST(json_extract(c, '$.content.parts') AS JSON[]), []),
          lambda p: coalesce(json_extract_string(p, '$.text'), '')))), ''), '') END AS raw
  FROM model_responses
)
SELECT response_id, ShopMemberId, {tw('raw')} AS text,
  CASE WHEN NOT ok THEN 'invalid' WHEN {tw('raw')} = '' THEN 'empty' ELSE 'ok' END AS status
FROM r"""

UPCOMING_HOLIDAYS_SQL = """WITH dates AS (SELECT DISTINCT city, as_of FROM context_payloads),
pub AS (SELECT DISTINCT date, name FROM holiday_calendar WHERE type = 'public'),
hits AS (
  SELECT d.city, d.as_of, p.date, p.name, CAST(p.date - d.as_of AS INTEGER) AS days
  FROM dates d JOIN pub p ON p.date - d.as_of BETWEEN 0 AND 30
),
agg AS (
  SELECT city, as_of, list(strftime(date, '%Y-%m-%d') || ' ' || name ORDER BY date, name) AS holidays,
         arg_min(name, (date, name)) AS n1, min(date) AS d1, min(days) AS nearest_days
  FROM hits GROUP BY city, as_of
)
SELECT d.city, d.as_of, coalesce(a.holidays, []) AS holidays, a.nearest_days,
  CASE WHEN a.n1 IS NULL THEN '30 天內無節慶'
       ELSE a.n1 || ' (' || strftime(a.d1, '%Y-%m-%d') || '，' || CAST(a.nearest_days AS VARCHAR) || ' 天後)' END AS summary
FROM dates d LEFT JOIN agg a USING (city, as_of)"""

EARTHQUAKE_REPORTS_SQL = """SELECT payload_id, city, as_of,
  coalesce(json_extract_string(body, '$.records.Earthquake[0].EarthquakeInfo.OriginTime'),
           json_extract_string(body, '$.records.Earthquake[0].ReportInfo.OriginTime')) AS origin_time,
  coalesce(json_extract_string(body, '$.records.Earthquake[0].EarthquakeInfo.EarthquakeMagnitude.MagnitudeValue'),
           json_extract_string(body, '$.records.Earthquake[0].EarthquakeInfo.EarthquakeMagnitude.MagnitudeType')) AS magnitude,
  try_cast(coalesce(json_extract_string(body, '$.records.Earthquake[0].EarthquakeInfo.FocalDepth'),
           json_extract_string(body, '$.records.Earthquake[0].EarthquakeInfo.Depth')) AS DOUBLE) AS depth,
  coalesce(json_extract_string(body, '$.records.Earthquake[0].EarthquakeInfo.Epicenter.EpicenterName'),
           json_extract_string(body, '$.records.Earthquake[0].EarthquakeInfo.Epicenter.Location')) AS epicenter
FROM context_payloads
WHERE dataset_id = 'earthquake' AND json_valid(body)
  AND json_array_length(json_extract(body, '$.records.Earthquake')) > 0"""

"""Reference SQL (DuckDB dialect) for the jobs in ``tallyline.plans.activity`` that SQL can state."""

from tallyline.plans.feeds_sql import CURRENT_CTE

_MONTHS = CURRENT_CTE + """
, months AS (
  SELECT service, resource_id, geo, lower(trim(label1, ' ')) AS label1, label2, measure, CAST(date_trunc('month', period) AS DATE) AS month, avg(value) AS value
  FROM cur WHERE value IS NOT NULL GROUP BY ALL)
"""

UNUSUAL_OBSERVATIONS_SQL = CURRENT_CTE + """
, daily AS (
  SELECT *, row_number() OVER () AS id FROM cur WHERE value IS NOT NULL AND resource_id IN ('TRF01', 'ARR02', 'ELC05', 'CRD06', 'PED10')),
pairs AS (
  SELECT a.id, b.value FROM daily a JOIN daily b ON a.service = b.service AND a.resource_id = b.resource_id AND a.geo = b.geo
    AND lower(trim(a.label1, ' ')) = lower(trim(b.label1, ' ')) AND a.label2 IS NOT DISTINCT FROM b.label2 AND a.measure = b.measure
  WHERE a.period <> b.period AND abs(a.period - b.period) <= 56 AND (a.period - b.period) % 7 = 0),
expected AS (SELECT id, median(value) AS expected FROM pairs GROUP BY id HAVING count(*) >= 8),
spread AS (SELECT id, any_value(expected) AS expected, median(abs(value - expected)) AS spread FROM pairs JOIN expected USING (id) GROUP BY id)
SELECT service, resource_id, geo, label1, label2, measure, period, value, expected, spread
FROM daily JOIN spread USING (id) WHERE abs(value - expected) > 7.5 * spread
"""

SEASONALLY_ADJUSTED_SERIES_SQL = _MONTHS + """
, framed AS (
  SELECT *, CASE WHEN count(*) OVER w = 13 THEN (sum(value) OVER w - (first_value(value) OVER w + last_value(value) OVER w) / 2) / 12 END AS trend
  FROM months WINDOW w AS (PARTITION BY service, resource_id, geo, label1, label2, measure ORDER BY month
                           RANGE BETWEEN INTERVAL 6 MONTHS PRECEDING AND INTERVAL 6 MONTHS FOLLOWING)),
raw AS (
  SELECT service, resource_id, geo, label1, label2, measure, month(month) AS m, median(value / trend) AS raw
  FROM framed WHERE trend <> 0 GROUP BY ALL),
levels AS (
  SELECT service, resource_id, geo, label1, label2, measure, avg(raw) AS level FROM raw GROUP BY ALL HAVING count(*) = 12 AND max(abs(raw)) > 0)
SELECT f.service, f.resource_id, f.geo, f.label1, f.label2, f.measure, f.month, f.value, f.trend,
  raw / level AS seasonal, f.value / nullif(raw / level, 0) AS adjusted
FROM framed f
JOIN raw r ON f.service = r.service AND f.resource_id = r.resource_id AND f.geo = r.geo AND f.label1 = r.label1
  AND f.label2 IS NOT DISTINCT FROM r.label2 AND f.measure = r.measure AND month(f.month) = r.m
JOIN levels l ON f.service = l.service AND f.resource_id = l.resource_id AND f.geo = l.geo AND f.label1 = l.label1
  AND f.label2 IS NOT DISTINCT FROM l.label2 AND f.measure = l.measure
"""

CRISIS_RECOVERY_SQL = _MONTHS + """
, base AS (
  SELECT service, resource_id, geo, label1, label2, measure, map(list(month(month)), list(value)) AS base FROM months
  WHERE year(month) = 2019 AND value <> 0 AND resource_id IN ('TRF01', 'ARR02', 'ELC05', 'CRD06', 'PED10') GROUP BY ALL HAVING count(*) = 12),
levels AS (
  SELECT m.*, round(m.value / base[month(m.month)], 6) AS level FROM months m
  JOIN base b ON m.service = b.service AND m.resource_id = b.resource_id AND m.geo = b.geo AND m.label1 = b.label1
    AND m.label2 IS NOT DISTINCT FROM b.label2 AND m.measure = b.measure
  WHERE year(m.month) > 2019),
lows AS (
  SELECT *, first_value(month) OVER (PARTITION BY service, resource_id, geo, label1, label2, measure ORDER BY level, month) AS low FROM levels)
SELECT service, resource_id, geo, label1, label2, measure, any_value(low) AS lowest_month, min(level) AS lowest_level,
  min(month) FILTER (month > low AND level >= 1) AS recovered_month, count(*) FILTER (level < 1) AS months_below, arg_max(level, month) AS latest_level
FROM lows GROUP BY ALL
"""

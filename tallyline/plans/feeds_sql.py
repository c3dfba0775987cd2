"""Reference SQL (DuckDB dialect) for the feed jobs in ``tallyline.plans.feeds``.

Each constant states, in plain SQL over the landed tables registered as
views, what the matching job returns. Tests run both and compare results.
"""

# Typed records and the current table: parsed period, NaN as NULL, latest fetch per key.
CURRENT_CTE = """
WITH typed AS (
  SELECT service, resource_id, geo, label1, label2, measure,
    COALESCE(
      CASE WHEN regexp_full_match(trim(period), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(trim(period), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(trim(period), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
           THEN CAST(try_strptime(trim(period), '%Y/%m/%d') AS DATE) END,
      CASE WHEN regexp_full_match(trim(period), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN CAST(try_strptime(trim(period), '%m/%d/%Y') AS DATE) END) AS period,
    CASE WHEN isnan(value) THEN NULL ELSE value END AS value, unit, fetched_at
  FROM observations),
cur AS (
  SELECT service, resource_id, geo, label1, label2, measure, period, value, unit, fetched_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY service, resource_id, geo, label1, label2, measure, period
      ORDER BY fetched_at DESC, value DESC NULLS LAST, unit DESC NULLS LAST) AS rn
    FROM typed WHERE period IS NOT NULL) WHERE rn = 1)
"""

CURRENT_OBSERVATIONS_SQL = CURRENT_CTE + "SELECT * FROM cur"

ROLLING_MEAN_DAILY_SQL = CURRENT_CTE + """
SELECT service, resource_id, geo, label1, label2, measure, period, value,
  CASE WHEN count(value) OVER w = 7 THEN round_even(avg(value) OVER w, 0) END AS avg_7
FROM cur WHERE resource_id IN ('TRF01', 'ARR02', 'ELC05', 'CRD06', 'PED10')
WINDOW w AS (PARTITION BY service, resource_id, geo, label1, label2, measure
             ORDER BY period ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

FORWARD_FILL_SERIES_SQL = CURRENT_CTE + """
SELECT service, resource_id, geo, label1, label2, measure, period, value,
  last_value(value IGNORE NULLS) OVER (PARTITION BY service, resource_id, geo, label1, label2, measure
    ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
FROM cur
"""

PCT_CHANGE_SERIES_SQL = CURRENT_CTE + """
, f AS (
  SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY service, resource_id, geo, label1, label2, measure
    ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM cur WHERE resource_id IN ('JOB08', 'CRG01'))
SELECT service, resource_id, geo, label1, label2, measure, period, value,
  filled / nullif(lag(filled, 12) OVER (PARTITION BY service, resource_id, geo, label1, label2, measure ORDER BY period), 0) - 1
    AS growth_12
FROM f
"""

DIFF_SERIES_SQL = CURRENT_CTE + """
SELECT service, resource_id, geo, label1, label2, measure, period, value,
  value - lag(value, 52) OVER (PARTITION BY service, resource_id, geo, label1, label2, measure ORDER BY period)
    AS change_52
FROM cur WHERE resource_id IN ('BEN03', 'INC04', 'FUL07')
"""

_ANNUAL = """
, annual AS (
  SELECT service, resource_id, geo, label1, label2, measure, period, value,
    CASE WHEN count(value) OVER w = 12 THEN sum(value) OVER w END AS annual_12
  FROM cur WHERE resource_id IN ('JOB08', 'CRG01')
  WINDOW w AS (PARTITION BY service, resource_id, geo, label1, label2, measure
               ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
"""

ROLLING_ANNUAL_TOTAL_SQL = CURRENT_CTE + _ANNUAL + "SELECT * FROM annual"

EVERY_THIRD_MONTH_SQL = CURRENT_CTE + _ANNUAL + """
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY service, resource_id, geo, label1, label2, measure ORDER BY period) - 1 AS pos
  FROM annual WHERE annual_12 IS NOT NULL)
SELECT service, resource_id, geo, label1, label2, measure, period,
  CAST(year(period) AS VARCHAR) || ' Q' || CAST(quarter(period) AS VARCHAR) AS quarter, annual_12, CAST(pos AS BIGINT) AS pos
FROM numbered WHERE pos % 3 = 0
"""

YEAR_OVERLAY_ALL_SQL = CURRENT_CTE + """
, numbered AS (
  SELECT *, year(period) AS y,
    row_number() OVER (PARTITION BY service, resource_id, geo, label1, label2, measure, year(period) ORDER BY period) AS pos
  FROM cur WHERE resource_id IN ('TRF01', 'ARR02', 'ELC05', 'CRD06', 'PED10') AND year(period) IN (2019, 2022))
SELECT b.service, b.resource_id, b.geo, b.label1, b.label2, b.measure, b.period AS date,
  b.value AS base_value, o.value AS other_value
FROM numbered b LEFT JOIN numbered o
  ON o.y = 2022 AND b.service = o.service AND b.resource_id = o.resource_id AND b.geo = o.geo
  AND b.label1 = o.label1 AND b.label2 IS NOT DISTINCT FROM o.label2 AND b.measure = o.measure AND b.pos = o.pos
WHERE b.y = 2019
"""

ROAD_TRAFFIC_OVERLAY_SQL = CURRENT_CTE + """
, smooth AS (
  SELECT service, geo, label1, label2, period,
    CASE WHEN count(value) OVER w = 7 THEN round_even(avg(value) OVER w, 0) END AS smoothed
  FROM cur WHERE resource_id = 'TRF01'
  WINDOW w AS (PARTITION BY service, geo, label1, label2 ORDER BY period ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
numbered AS (
  SELECT *, year(period) AS y,
    row_number() OVER (PARTITION BY service, geo, label1, label2, year(period) ORDER BY period) AS pos
  FROM smooth WHERE year(period) IN (2019, 2022))
SELECT b.service, b.geo, b.label1, b.label2, b.period AS date, b.smoothed AS v2019, o.smoothed AS v2022
FROM numbered b LEFT JOIN numbered o
  ON o.y = 2022 AND b.service = o.service AND b.geo = o.geo AND b.label1 = o.label1
  AND b.label2 IS NOT DISTINCT FROM o.label2 AND b.pos = o.pos
WHERE b.y = 2019
"""

BORDER_ARRIVALS_OVERLAY_SQL = CURRENT_CTE + """
, numbered AS (
  SELECT service, geo, measure, period, value, year(period) AS y,
    row_number() OVER (PARTITION BY service, geo, measure, year(period) ORDER BY period) AS pos
  FROM cur WHERE resource_id = 'ARR02' AND label1 = 'Total' AND year(period) IN (2019, 2022))
SELECT b.service, b.geo, b.measure, b.period AS date, b.value AS v2019, o.value AS v2022
FROM numbered b LEFT JOIN numbered o
  ON o.y = 2022 AND b.service = o.service AND b.geo = o.geo AND b.measure = o.measure AND b.pos = o.pos
WHERE b.y = 2019
"""

FEED_REST_OF_COUNTRY_SQL = CURRENT_CTE + """
, c AS (SELECT * FROM cur WHERE resource_id <> 'CRG01')
SELECT r.service, r.resource_id, r.geo, r.label1, r.label2, r.measure, r.period, r.value,
  n.value AS national, n.value - r.value AS rest
FROM c r LEFT JOIN c n
  ON n.geo = 'All regions' AND r.service = n.service AND r.resource_id = n.resource_id AND r.label1 = n.label1
  AND r.label2 IS NOT DISTINCT FROM n.label2 AND r.measure = n.measure AND r.period = n.period
WHERE r.geo <> 'All regions'
"""

HEADLINE_LATEST_SQL = CURRENT_CTE + """
, nn AS (SELECT * FROM cur WHERE value IS NOT NULL),
latest AS (
  SELECT service, resource_id, geo, label1, label2, measure, max(period) AS latest_period
  FROM nn GROUP BY ALL),
lv AS (
  SELECT l.*, n.value AS latest_value, CAST(l.latest_period - INTERVAL 12 MONTH AS DATE) AS target
  FROM latest l JOIN nn n USING (service, resource_id, geo, label1, measure)
  WHERE l.label2 IS NOT DISTINCT FROM n.label2 AND n.period = l.latest_period),
ago AS (
  SELECT lv.service, lv.resource_id, lv.geo, lv.label1, lv.label2, lv.measure, max(n.period) AS year_ago_period
  FROM lv JOIN nn n USING (service, resource_id, geo, label1, measure)
  WHERE lv.label2 IS NOT DISTINCT FROM n.label2 AND n.period <= lv.target
  GROUP BY ALL)
SELECT lv.service, lv.resource_id, lv.geo, lv.label1, lv.label2, lv.measure, lv.latest_period, lv.latest_value,
  a.year_ago_period, n.value AS year_ago_value, lv.latest_value / nullif(n.value, 0) - 1 AS change
FROM lv
LEFT JOIN ago a ON a.service = lv.service AND a.resource_id = lv.resource_id AND a.geo = lv.geo
  AND a.label1 = lv.label1 AND a.label2 IS NOT DISTINCT FROM lv.label2 AND a.measure = lv.measure
LEFT JOIN nn n ON n.service = lv.service AND n.resource_id = lv.resource_id AND n.geo = lv.geo
  AND n.label1 = lv.label1 AND n.label2 IS NOT DISTINCT FROM lv.label2 AND n.measure = lv.measure
  AND n.period = a.year_ago_period
"""

OBSERVATION_QUALITY_REPORT_SQL = """
WITH t AS (
  SELECT *,
    COALESCE(
      CASE WHEN regexp_full_match(trim(period), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(trim(period), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(trim(period), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
           THEN CAST(try_strptime(trim(period), '%Y/%m/%d') AS DATE) END,
      CASE WHEN regexp_full_match(trim(period), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN CAST(try_strptime(trim(period), '%m/%d/%Y') AS DATE) END) AS p
  FROM observations),
counts AS (
  SELECT service, resource_id, count(*) AS n_rows,
    count(*) FILTER (WHERE p IS NULL) AS bad_periods,
    count(*) FILTER (WHERE value IS NULL) AS null_values,
    count(*) FILTER (WHERE isnan(value)) AS nan_values,
    count(*) FILTER (WHERE p IS NOT NULL AND fetched_at > CAST(p AS TIMESTAMP) + INTERVAL 90 DAY) AS late_rows
  FROM t GROUP BY ALL),
dist AS (
  SELECT service, resource_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM observations) GROUP BY ALL),
rev AS (
  SELECT service, resource_id, count(*) AS revised_keys FROM (
    SELECT service, resource_id, geo, label1, label2, measure, p FROM t WHERE p IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT fetched_at) >= 2) GROUP BY ALL)
SELECT c.service, c.resource_id, c.n_rows, c.n_rows - d.n_distinct AS repeated_rows, c.bad_periods,
  c.null_values, c.nan_values, CAST(COALESCE(r.revised_keys, 0) AS BIGINT) AS revised_keys, c.late_rows
FROM counts c JOIN dist d USING (service, resource_id) LEFT JOIN rev r USING (service, resource_id)
"""

SERIES_GAP_REPORT_SQL = CURRENT_CTE + """
, s AS (
  SELECT *, min(period) OVER (PARTITION BY service, resource_id, geo, label1, label2, measure) AS first_p
  FROM cur WHERE resource_id IN ('TRF01', 'ARR02', 'ELC05', 'CRD06', 'PED10', 'BEN03', 'INC04', 'FUL07', 'JOB08', 'CRG01')),
g AS (
  SELECT service, resource_id, geo, label1, label2, measure, min(period) AS first_period, max(period) AS last_period,
    count(*) AS present, count(*) FILTER (WHERE value IS NULL) AS null_values,
    count(*) FILTER (WHERE (period - first_p) % 7 <> 0) AS off_week,
    count(*) FILTER (WHERE period <> last_day(period)) AS off_month
  FROM s GROUP BY service, resource_id, geo, label1, label2, measure),
g2 AS (
  SELECT *, CASE WHEN resource_id IN ('BEN03', 'INC04', 'FUL07') THEN off_week
                 WHEN resource_id IN ('JOB08', 'CRG01') THEN off_month ELSE 0 END AS off_grid FROM g)
SELECT service, resource_id, geo, label1, label2, measure, first_period, last_period, present,
  CAST(off_grid AS BIGINT) AS off_grid, CAST(expected AS BIGINT) AS expected,
  CAST(expected - (present - off_grid) AS BIGINT) AS missing, null_values
FROM (SELECT *,
  CASE WHEN resource_id IN ('BEN03', 'INC04', 'FUL07') THEN (last_period - first_period) // 7 + 1
       WHEN resource_id IN ('JOB08', 'CRG01') THEN
         (year(last_period) * 12 + month(last_period)) - (year(first_period) * 12 + month(first_period)) + 1
         - CASE WHEN last_period <> last_day(last_period) THEN 1 ELSE 0 END
       ELSE (last_period - first_period) + 1 END AS expected
  FROM g2)
"""

REVISION_HISTORY_SQL = CURRENT_CTE.split("cur AS (")[0].rstrip().rstrip(",") + """
, v AS (SELECT * FROM typed WHERE period IS NOT NULL),
agg AS (
  SELECT service, resource_id, geo, label1, label2, measure, period, count(DISTINCT fetched_at) AS versions,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
  FROM v GROUP BY ALL HAVING count(DISTINCT fetched_at) >= 2),
fv AS (
  SELECT agg.service, agg.resource_id, agg.geo, agg.label1, agg.label2, agg.measure, agg.period, max(v.value) AS first_value
  FROM v JOIN agg ON v.service = agg.service AND v.resource_id = agg.resource_id AND v.geo = agg.geo
    AND v.label1 = agg.label1 AND v.label2 IS NOT DISTINCT FROM agg.label2 AND v.measure = agg.measure
    AND v.period = agg.period AND v.fetched_at = agg.first_fetched_at
  GROUP BY agg.service, agg.resource_id, agg.geo, agg.label1, agg.label2, agg.measure, agg.period),
lv AS (
  SELECT agg.service, agg.resource_id, agg.geo, agg.label1, agg.label2, agg.measure, agg.period, max(v.value) AS last_value
  FROM v JOIN agg ON v.service = agg.service AND v.resource_id = agg.resource_id AND v.geo = agg.geo
    AND v.label1 = agg.label1 AND v.label2 IS NOT DISTINCT FROM agg.label2 AND v.measure = agg.measure
    AND v.period = agg.period AND v.fetched_at = agg.last_fetched_at
  GROUP BY agg.service, agg.resource_id, agg.geo, agg.label1, agg.label2, agg.measure, agg.period)
SELECT a.service, a.resource_id, a.geo, a.label1, a.label2, a.measure, a.period, a.versions,
  a.first_fetched_at, a.last_fetched_at, f.first_value, l.last_value, l.last_value - f.first_value AS change
FROM agg a
JOIN fv f ON f.service = a.service AND f.resource_id = a.resource_id AND f.geo = a.geo AND f.label1 = a.label1
  AND f.label2 IS NOT DISTINCT FROM a.label2 AND f.measure = a.measure AND f.period = a.period
JOIN lv l ON l.service = a.service AND l.resource_id = a.resource_id AND l.geo = a.geo AND l.label1 = a.label1
  AND l.label2 IS NOT DISTINCT FROM a.label2 AND l.measure = a.measure AND l.period = a.period
"""

DEDUPE_OBSERVATION_PAGES_SQL = "SELECT DISTINCT * FROM observations"

FORMAT_COLUMNS_SQL = CURRENT_CTE + """
SELECT service, resource_id, geo, label1, label2, measure, period, value,
  CASE WHEN value IS NULL THEN NULL
       WHEN round(value) < 0 THEN '-' || format('{:,}', CAST(-round(value) AS HUGEINT))
       ELSE format('{:,}', CAST(round(value) AS HUGEINT)) END AS value_text,
  strftime(period, '%d-%b-%y') AS period_text
FROM cur
"""

BENEFIT_RECIPIENTS_SQL = CURRENT_CTE + """
, jobs AS (
  SELECT service, geo, period, COALESCE(value, 0) AS jobseekers
  FROM cur WHERE resource_id = 'BEN03' AND label1 = 'Jobseeker support'),
rel AS (
  SELECT service, period, value, row_number() OVER (PARTITION BY service ORDER BY period) - 1 AS pos
  FROM cur WHERE resource_id = 'INC04' AND geo = 'All regions' AND label1 = 'Total recipients'),
scaled AS (
  SELECT service, period, nullif(round_even(value * CASE WHEN pos < 9 THEN 0.395 WHEN pos < 14 THEN 0.43 ELSE 0.49 END, 0), 0)
    AS relief
  FROM rel)
SELECT j.service, j.geo, j.period, j.jobseekers, s.relief, j.jobseekers + COALESCE(s.relief, 0) AS total
FROM jobs j LEFT JOIN scaled s USING (service, period)
"""

_PORTS = """
, flows AS (
  SELECT service, period, value, label2,
    CASE WHEN label1 = 'Exports' AND measure = 'Free on board value' THEN 'exports'
         WHEN label1 = 'Imports' AND measure = 'Cost including insurance and freight' THEN 'imports' END AS direction,
    CASE WHEN suffix(label2, ' (sea)') THEN 'sea' WHEN suffix(label2, ' Airport') THEN 'air'
         WHEN label2 = 'Total all cargo' THEN 'all' END AS kind,
    CASE WHEN suffix(label2, ' (sea)') THEN label2[1:length(label2) - 6]
         WHEN suffix(label2, ' Airport') THEN label2[1:length(label2) - 8] END AS region
  FROM cur WHERE resource_id = 'CRG01' AND period >= DATE '2006-04-01'),
f AS (SELECT * FROM flows WHERE direction IS NOT NULL AND kind IS NOT NULL),
regions AS (
  SELECT service, direction, region FROM f WHERE kind <> 'all' GROUP BY ALL HAVING count(DISTINCT kind) = 2),
rows_ AS (
  SELECT f.service, f.direction, f.region, f.period, f.kind, f.value FROM f JOIN regions USING (service, direction, region)
  UNION ALL
  SELECT f.service, f.direction, r.region, f.period, f.kind, f.value FROM f JOIN regions r USING (service, direction)
  WHERE f.kind = 'all'),
wide AS (
  SELECT service, direction, region, period,
    avg(value) FILTER (WHERE kind = 'sea') AS seaport, avg(value) FILTER (WHERE kind = 'air') AS airport,
    avg(value) FILTER (WHERE kind = 'all') AS all_ports
  FROM rows_ WHERE value IS NOT NULL GROUP BY ALL),
annual AS (
  SELECT service, direction, region, period,
    CASE WHEN count(seaport) OVER w = 12 THEN sum(seaport) OVER w * 1000 END AS seaport,
    CASE WHEN count(airport) OVER w = 12 THEN sum(airport) OVER w * 1000 END AS airport,
    CASE WHEN count(all_ports) OVER w = 12 THEN sum(all_ports) OVER w * 1000 END AS all_ports
  FROM wide
  WINDOW w AS (PARTITION BY service, direction, region ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)),
full_ AS (
  SELECT *, seaport + airport AS region_ports, all_ports - (seaport + airport) AS rest_ports FROM annual),
complete AS (
  SELECT *, row_number() OVER (PARTITION BY service, direction, region ORDER BY period) - 1 AS pos
  FROM full_ WHERE seaport IS NOT NULL AND airport IS NOT NULL AND all_ports IS NOT NULL),
quarters AS (
  SELECT *, CAST(year(period) AS VARCHAR) || ' Q' || CAST(quarter(period) AS VARCHAR) AS quarter,
    row_number() OVER (PARTITION BY service, direction, region ORDER BY period) - 1 AS qpos
  FROM complete WHERE pos % 3 = 0)
"""

PORT_TRADE_LEVELS_SQL = CURRENT_CTE + _PORTS + """
SELECT service, direction, region, period, quarter, seaport, airport, region_ports, rest_ports, all_ports
FROM quarters WHERE qpos >= 4
"""

PORT_TRADE_GROWTH_SQL = CURRENT_CTE + _PORTS + """
, g AS (
  SELECT service, direction, region, period, quarter,
    seaport / nullif(lag(seaport, 4) OVER w, 0) - 1 AS seaport_growth,
    airport / nullif(lag(airport, 4) OVER w, 0) - 1 AS airport_growth,
    region_ports / nullif(lag(region_ports, 4) OVER w, 0) - 1 AS region_ports_growth,
    rest_ports / nullif(lag(rest_ports, 4) OVER w, 0) - 1 AS rest_ports_growth,
    all_ports / nullif(lag(all_ports, 4) OVER w, 0) - 1 AS all_ports_growth
  FROM quarters WINDOW w AS (PARTITION BY service, direction, region ORDER BY period))
SELECT * FROM g WHERE seaport_growth IS NOT NULL AND airport_growth IS NOT NULL AND region_ports_growth IS NOT NULL
  AND rest_ports_growth IS NOT NULL AND all_ports_growth IS NOT NULL
"""

TRAFFIC_ROLLING_MEAN_SQL = CURRENT_CTE + """
SELECT service, resource_id, geo, label1, label2, measure, period, value,
  CASE WHEN count(value) OVER w = 7 THEN round_even(avg(value) OVER w, 0) END AS avg_7
FROM cur WHERE resource_id = 'TRF01'
WINDOW w AS (PARTITION BY service, resource_id, geo, label1, label2, measure
             ORDER BY period ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

OBSERVATION_QUARANTINE_SQL = """
SELECT page_id, rec_no, service, resource_id, geo, label1, label2, measure, period AS raw_period,
  CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at, 'unparseable period' AS reason
FROM observations
WHERE COALESCE(
  CASE WHEN regexp_full_match(trim(period), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(period), '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(trim(period), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(trim(period), '%Y/%m/%d') AS DATE) END,
  CASE WHEN regexp_full_match(trim(period), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(period), '%m/%d/%Y') AS DATE) END)
  IS NULL
"""

# A batch is a service's day of fetches. Later days always hold later fetches, so a series period's
# stored value after a batch is the batch's own best record.
MERGE_DAILY_BATCHES_SQL = CURRENT_CTE + """
, best AS (
  SELECT service, resource_id, geo, label1, label2, measure, period, CAST(fetched_at AS DATE) AS batch_date,
    arg_max(struct_pack(v := value), (fetched_at, value IS NOT NULL, coalesce(value, 0))).v AS value
  FROM typed WHERE period IS NOT NULL GROUP BY ALL),
seen AS (
  SELECT service, batch_date, value, lag(value) OVER w AS before, row_number() OVER w AS nth FROM best
  WINDOW w AS (PARTITION BY service, resource_id, geo, label1, label2, measure, period ORDER BY batch_date)),
outcomes AS (
  SELECT service, batch_date, count(*) FILTER (WHERE nth = 1) AS inserted,
    count(*) FILTER (WHERE nth > 1 AND value IS DISTINCT FROM before) AS changed,
    count(*) FILTER (WHERE nth > 1 AND value IS NOT DISTINCT FROM before) AS unchanged
  FROM seen GROUP BY ALL),
landed AS (
  SELECT service, CAST(fetched_at AS DATE) AS batch_date, count(*) AS n_rows, count(*) FILTER (WHERE period IS NULL) AS bad_periods
  FROM typed GROUP BY ALL)
SELECT service, batch_date, n_rows, bad_periods, coalesce(inserted, 0) AS inserted, coalesce(changed, 0) AS changed,
  coalesce(unchanged, 0) AS unchanged
FROM landed LEFT JOIN outcomes USING (service, batch_date)
"""

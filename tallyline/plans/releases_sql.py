r"""Reference SQL (DuckDB dialect) for the release jobs in ``tallyline.plans.releases``."""

# Kept release rows, typed; quarter_start is the first day of the calendar quarter.
TYPED_CTE = r"""
WITH t AS (
  SELECT archive, member, CAST(line_no AS BIGINT) AS line_no, series_reference,
    make_date(CAST(trim(period)[1:4] AS INTEGER), CAST(trim(period)[6:7] AS INTEGER), 1) AS period,
    CASE WHEN regexp_full_match(trim(data_value), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(data_value) AS DOUBLE) END
      AS value,
    suppressed, status, units,
    CASE WHEN regexp_full_match(trim(magnitude), '[+-]?[0-9]+') THEN TRY_CAST(trim(magnitude) AS INTEGER) END
      AS magnitude,
    subject, group_name, series_title_1, series_title_2, series_title_3, series_title_4, series_title_5
  FROM release_rows WHERE regexp_full_match(trim(period), '[0-9]{4}\.(0[1-9]|1[0-2])')),
tq AS (SELECT *, CAST(date_trunc('quarter', period) AS DATE) AS qs,
  CAST(year(period) AS VARCHAR) || ' Q' || CAST(quarter(period) AS VARCHAR) AS quarter FROM t)
"""

INGEST_RELEASE_ARCHIVES_SQL = TYPED_CTE + """
SELECT archive, member, line_no, series_reference, period, quarter, value, suppressed, status, units, magnitude,
  subject, group_name, series_title_1, series_title_2, series_title_3, series_title_4, series_title_5
FROM tq
"""

RELEASE_QUALITY_REPORT_SQL = r"""
WITH r AS (
  SELECT *, COALESCE(regexp_full_match(trim(period), '[0-9]{4}\.(0[1-9]|1[0-2])'), false) AS period_ok,
    COALESCE(regexp_full_match(trim(data_value), '[+-]?[0-9]+(\.[0-9]+)?'), false) AS value_ok
  FROM release_rows),
c AS (
  SELECT archive, count(*) AS n_rows, count(*) FILTER (WHERE NOT period_ok) AS bad_periods,
    count(*) FILTER (WHERE NOT value_ok) AS non_numeric_values,
    count(*) FILTER (WHERE suppressed = 'Y') AS suppressed_rows
  FROM r GROUP BY archive),
d AS (
  SELECT archive, count(*) AS n_distinct FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM release_rows) GROUP BY archive),
k AS (
  SELECT archive, count(*) AS conflicting_keys FROM (
    SELECT archive, series_reference, trim(period) FROM r WHERE period_ok AND value_ok
    GROUP BY ALL HAVING count(DISTINCT CAST(trim(data_value) AS DOUBLE)) >= 2) GROUP BY archive)
SELECT c.archive, c.n_rows, c.bad_periods, c.non_numeric_values, c.suppressed_rows,
  c.n_rows - d.n_distinct AS repeated_records, CAST(COALESCE(k.conflicting_keys, 0) AS BIGINT) AS conflicting_keys
FROM c JOIN d USING (archive) LEFT JOIN k USING (archive)
"""

_QLABEL = "CAST(year(qs) AS VARCHAR) || ' Q' || CAST(quarter(qs) AS VARCHAR)"

PIVOT_SERIES_SQL = TYPED_CTE + f"""
, w AS (
  SELECT archive, series_title_2 AS region, series_title_5 AS adjustment, qs,
    avg(value) FILTER (WHERE series_title_1 = 'Persons Employed in Labour Force') AS employed,
    avg(value) FILTER (WHERE series_title_1 = 'Persons Unemployed in Labour Force') AS unemployed,
    avg(value) FILTER (WHERE series_title_1 = 'Total Labour Force') AS labour_force,
    avg(value) FILTER (WHERE series_title_1 = 'Not in Labour Force') AS not_in_labour_force,
    avg(value) FILTER (WHERE series_title_1 = 'Working Age Population') AS working_age_population,
    avg(value) FILTER (WHERE series_title_1 = 'Labour Force Participation Rate') AS participation_rate
  FROM tq WHERE group_name = 'Labour force status by region'
  GROUP BY archive, series_title_2, series_title_5, qs)
SELECT archive, region, adjustment, {_QLABEL} AS quarter, qs AS quarter_start, employed, unemployed, labour_force,
  not_in_labour_force, working_age_population, participation_rate
FROM w WHERE NOT (employed IS NULL AND unemployed IS NULL AND labour_force IS NULL AND not_in_labour_force IS NULL
  AND working_age_population IS NULL AND participation_rate IS NULL)
"""

RESIDUAL_REST_OF_COUNTRY_SQL = f"""
WITH p AS ({PIVOT_SERIES_SQL})
SELECT r.archive, r.region, r.adjustment, r.quarter,
  t.employed - r.employed AS employed, t.unemployed - r.unemployed AS unemployed,
  t.labour_force - r.labour_force AS labour_force, t.not_in_labour_force - r.not_in_labour_force AS not_in_labour_force,
  t.working_age_population - r.working_age_population AS working_age_population
FROM p r LEFT JOIN p t ON t.region = 'Total All Regions' AND t.archive = r.archive
  AND t.adjustment IS NOT DISTINCT FROM r.adjustment AND t.quarter = r.quarter
WHERE r.region <> 'Total All Regions'
"""

_LABOUR_Q = """
, lq AS (
  SELECT archive, series_title_2 AS region, qs,
    avg(value) FILTER (WHERE series_title_1 = 'Total Labour Force') AS labour_force,
    avg(value) FILTER (WHERE series_title_1 = 'Not in Labour Force') AS not_in_labour_force,
    avg(value) FILTER (WHERE series_title_1 = 'Working Age Population') AS working_age_population,
    avg(value) FILTER (WHERE series_title_1 = 'Labour Force Participation Rate') AS participation_rate
  FROM tq WHERE group_name = 'Labour force status by region' AND series_title_5 = 'Actual'
  GROUP BY archive, series_title_2, qs),
lq2 AS (SELECT * FROM lq WHERE NOT (labour_force IS NULL AND not_in_labour_force IS NULL
  AND working_age_population IS NULL AND participation_rate IS NULL))
"""

LABOUR_FORCE_LEVELS_SQL = TYPED_CTE + _LABOUR_Q + f"""
SELECT archive, region, {_QLABEL} AS quarter, qs AS quarter_start, labour_force * 1000 AS active_labour_force,
  not_in_labour_force * 1000 AS not_in_labour_force, working_age_population * 1000 AS working_age_population,
  participation_rate / 100 AS participation_rate
FROM lq2 WHERE qs >= DATE '2000-01-01'
"""

LABOUR_FORCE_GROWTH_SQL = TYPED_CTE + _LABOUR_Q + f"""
, f AS (SELECT *, last_value(labour_force IGNORE NULLS) OVER (PARTITION BY archive, region ORDER BY qs
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled FROM lq2),
g AS (SELECT *,
    filled / nullif(lag(filled, 4) OVER (PARTITION BY archive, region ORDER BY qs), 0) - 1 AS growth_rate,
    (labour_force - lag(labour_force, 4) OVER (PARTITION BY archive, region ORDER BY qs)) * 1000 AS growth_level
  FROM f)
SELECT archive, region, {_QLABEL} AS quarter, qs AS quarter_start, growth_rate, growth_level
FROM g WHERE qs >= DATE '2000-01-01'
"""

_EMPLOYMENT_Q = """
, e AS (SELECT * FROM tq WHERE group_name = 'Labour force status by region' AND series_title_5 = 'Actual'
  AND series_title_1 IN ('Persons Employed in Labour Force', 'Persons Unemployed in Labour Force')
  AND period >= DATE '1999-01-01'),
regions AS (SELECT DISTINCT archive, series_title_2 AS region FROM e WHERE series_title_2 <> 'Total All Regions'),
rm AS (
  SELECT archive, series_title_2 AS region, qs,
    avg(value) FILTER (WHERE series_title_1 = 'Persons Employed in Labour Force') * 1000 AS employed,
    avg(value) FILTER (WHERE series_title_1 = 'Persons Unemployed in Labour Force') * 1000 AS unemployed
  FROM e WHERE series_title_2 <> 'Total All Regions' AND value IS NOT NULL GROUP BY ALL),
tm AS (
  SELECT archive, qs,
    avg(value) FILTER (WHERE series_title_1 = 'Persons Employed in Labour Force') * 1000 AS t_employed,
    avg(value) FILTER (WHERE series_title_1 = 'Persons Unemployed in Labour Force') * 1000 AS t_unemployed
  FROM e WHERE series_title_2 = 'Total All Regions' AND value IS NOT NULL GROUP BY ALL),
te AS (SELECT regions.archive, regions.region, tm.qs, tm.t_employed, tm.t_unemployed FROM regions JOIN tm USING (archive)),
eq AS (
  SELECT COALESCE(rm.archive, te.archive) AS archive, COALESCE(rm.region, te.region) AS region,
    COALESCE(rm.qs, te.qs) AS qs, rm.employed, rm.unemployed,
    te.t_employed - rm.employed AS employed_rest, te.t_unemployed - rm.unemployed AS unemployed_rest
  FROM rm FULL OUTER JOIN te ON rm.archive = te.archive AND rm.region = te.region AND rm.qs = te.qs),
eqn AS (SELECT *, row_number() OVER (PARTITION BY archive, region ORDER BY qs) - 1 AS pos FROM eq)
"""

EMPLOYMENT_LEVELS_SQL = TYPED_CTE + _EMPLOYMENT_Q + f"""
SELECT archive, region, {_QLABEL} AS quarter, qs AS quarter_start, employed, employed_rest, unemployed, unemployed_rest
FROM eqn WHERE pos >= 4
"""

EMPLOYMENT_GROWTH_SQL = TYPED_CTE + _EMPLOYMENT_Q + f"""
, f AS (SELECT *,
    last_value(employed IGNORE NULLS) OVER w AS fe, last_value(employed_rest IGNORE NULLS) OVER w AS fr
  FROM eqn WINDOW w AS (PARTITION BY archive, region ORDER BY qs ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
g AS (SELECT *,
    fe / nullif(lag(fe, 4) OVER (PARTITION BY archive, region ORDER BY qs), 0) - 1 AS employed_growth,
    fr / nullif(lag(fr, 4) OVER (PARTITION BY archive, region ORDER BY qs), 0) - 1 AS employed_rest_growth
  FROM f)
SELECT archive, region, {_QLABEL} AS quarter, qs AS quarter_start, employed_growth, employed_rest_growth
FROM g WHERE pos >= 4
"""

YOUTH_NEET_BY_LOCATION_SQL = TYPED_CTE + f"""
, y AS (SELECT * FROM tq WHERE group_name = 'Youth not in employment, education or training'
  AND series_title_4 = 'Total 15-24 years' AND period >= DATE '2007-01-01'),
regions AS (SELECT DISTINCT archive, series_title_2 AS region FROM y WHERE series_title_2 <> 'Total All Regions'),
rm AS (SELECT archive, series_title_2 AS region, qs, avg(value) / 100 AS region_rate
  FROM y WHERE series_title_2 <> 'Total All Regions' AND value IS NOT NULL GROUP BY ALL),
tm AS (SELECT archive, qs, avg(value) / 100 AS national_rate
  FROM y WHERE series_title_2 = 'Total All Regions' AND value IS NOT NULL GROUP BY ALL),
te AS (SELECT regions.archive, regions.region, tm.qs, tm.national_rate FROM regions JOIN tm USING (archive)),
b AS (
  SELECT COALESCE(rm.archive, te.archive) AS archive, COALESCE(rm.region, te.region) AS region,
    COALESCE(rm.qs, te.qs) AS qs, rm.region_rate, te.national_rate
  FROM rm FULL OUTER JOIN te ON rm.archive = te.archive AND rm.region = te.region AND rm.qs = te.qs)
SELECT archive, region, {_QLABEL} AS quarter, qs AS quarter_start, region_rate, national_rate FROM b
"""

YOUTH_NEET_BY_AGE_SQL = TYPED_CTE + f"""
, w AS (
  SELECT archive, series_title_2 AS region, qs,
    avg(value) FILTER (WHERE series_title_4 = '15-19 years') / 100 AS rate_15_19,
    avg(value) FILTER (WHERE series_title_4 = '20-24 years') / 100 AS rate_20_24,
    avg(value) FILTER (WHERE series_title_4 = 'Total 15-24 years') / 100 AS rate_15_24
  FROM tq WHERE group_name = 'Youth not in employment, education or training' AND period >= DATE '2007-01-01'
  GROUP BY archive, series_title_2, qs)
SELECT archive, region, {_QLABEL} AS quarter, qs AS quarter_start, rate_15_19, rate_20_24, rate_15_24
FROM w WHERE NOT (rate_15_19 IS NULL AND rate_20_24 IS NULL AND rate_15_24 IS NULL)
"""

_CONSENTS = """
, w AS (
  SELECT archive, series_title_1 AS region, qs,
    avg(value) FILTER (WHERE series_title_2 = 'Residential buildings') AS residential,
    avg(value) FILTER (WHERE series_title_2 = 'Non-residential buildings') AS non_residential
  FROM tq WHERE group_name = 'Approvals by region and building type' AND series_title_3 = 'Value'
    AND period >= DATE '2006-01-01'
  GROUP BY archive, series_title_1, qs),
w2 AS (SELECT * FROM w WHERE NOT (residential IS NULL AND non_residential IS NULL)),
a AS (
  SELECT archive, region, qs,
    CASE WHEN count(residential) OVER r = 4 THEN sum(residential) OVER r END AS residential_annual,
    CASE WHEN count(non_residential) OVER r = 4 THEN sum(non_residential) OVER r END AS non_residential_annual,
    row_number() OVER (PARTITION BY archive, region ORDER BY qs) - 1 AS pos
  FROM w2 WINDOW r AS (PARTITION BY archive, region ORDER BY qs ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))
"""

BUILDING_CONSENTS_ANNUAL_SQL = TYPED_CTE + _CONSENTS + f"""
SELECT archive, region, {_QLABEL} AS quarter, qs AS quarter_start, residential_annual, non_residential_annual
FROM a WHERE pos >= 8
"""

BUILDING_CONSENTS_GROWTH_SQL = TYPED_CTE + _CONSENTS + f"""
, f AS (SELECT *,
    last_value(residential_annual IGNORE NULLS) OVER w AS fr, last_value(non_residential_annual IGNORE NULLS) OVER w AS fn
  FROM a WINDOW w AS (PARTITION BY archive, region ORDER BY qs ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
g AS (SELECT *,
    fr / nullif(lag(fr, 4) OVER (PARTITION BY archive, region ORDER BY qs), 0) - 1 AS residential_growth,
    fn / nullif(lag(fn, 4) OVER (PARTITION BY archive, region ORDER BY qs), 0) - 1 AS non_residential_growth
  FROM f)
SELECT archive, region, {_QLABEL} AS quarter, qs AS quarter_start, residential_growth, non_residential_growth
FROM g WHERE pos >= 8
"""

RELEASE_QUARANTINE_SQL = r"""
SELECT *, 'malformed period' AS reason FROM release_rows
WHERE NOT COALESCE(regexp_full_match(trim(period), '[0-9]{4}\.(0[1-9]|1[0-2])'), false)
"""

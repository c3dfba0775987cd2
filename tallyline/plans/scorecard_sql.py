"""Reference SQL (DuckDB dialect) for the regional scorecard: one outer join after another."""

from tallyline.plans.feeds_sql import CURRENT_OBSERVATIONS_SQL
from tallyline.plans.releases_sql import BUILDING_CONSENTS_ANNUAL_SQL, LABOUR_FORCE_LEVELS_SQL

REGIONAL_SCORECARD_SQL = rf"""
WITH levels AS ({LABOUR_FORCE_LEVELS_SQL}), consents AS ({BUILDING_CONSENTS_ANNUAL_SQL}), feed AS ({CURRENT_OBSERVATIONS_SQL}),
l AS (SELECT * FROM (
  SELECT regexp_extract(archive, '^s([0-9]+)', 1) AS office, CASE region WHEN 'Total All Regions' THEN 'All regions' ELSE region END AS region,
    quarter, active_labour_force, participation_rate,
    row_number() OVER (PARTITION BY office, CASE region WHEN 'Total All Regions' THEN 'All regions' ELSE region END, quarter ORDER BY archive DESC) AS nth
  FROM levels) WHERE nth = 1 AND office <> ''),
b AS (SELECT * FROM (
  SELECT regexp_extract(archive, '^s([0-9]+)', 1) AS office, CASE region WHEN 'Total All Regions' THEN 'All regions' ELSE region END AS region,
    quarter, residential_annual, non_residential_annual,
    row_number() OVER (PARTITION BY office, CASE region WHEN 'Total All Regions' THEN 'All regions' ELSE region END, quarter ORDER BY archive DESC) AS nth
  FROM consents) WHERE nth = 1 AND office <> ''),
f AS (
  SELECT regexp_extract(service, '//api\.stats([0-9]+)', 1) AS office, CASE geo WHEN 'Total All Regions' THEN 'All regions' ELSE geo END AS region,
    year(period) || ' Q' || quarter(period) AS quarter,
    avg(value) FILTER (WHERE resource_id = 'BEN03') AS jobseekers, avg(value) FILTER (WHERE resource_id = 'TRF01') AS light_traffic,
    sum(value) FILTER (WHERE resource_id = 'JOB08') AS job_ads
  FROM feed WHERE value IS NOT NULL AND (resource_id IN ('BEN03', 'JOB08')
    OR resource_id = 'TRF01' AND label2 IS NULL AND lower(trim(label1)) = 'light vehicles')
  GROUP BY ALL HAVING office <> '')
SELECT office, region, quarter, active_labour_force, participation_rate, residential_annual, non_residential_annual,
  jobseekers, light_traffic, job_ads
FROM l FULL JOIN b USING (office, region, quarter) FULL JOIN f USING (office, region, quarter)
"""

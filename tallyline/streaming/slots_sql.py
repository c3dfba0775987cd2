"""Reference SQL (DuckDB dialect) for the dashboard slots that streams keep current."""

from tallyline.plans.feeds_sql import BORDER_ARRIVALS_OVERLAY_SQL, ROAD_TRAFFIC_OVERLAY_SQL
from tallyline.plans.text_sql import MOBILITY_SMOOTHED_SQL

STREAM_DASHBOARD_PUBLISH_SQL = f"""
WITH m AS ({MOBILITY_SMOOTHED_SQL}), t AS ({ROAD_TRAFFIC_OVERLAY_SQL}), a AS ({BORDER_ARRIVALS_OVERLAY_SQL}),
years AS (
  SELECT 'transport' AS dashboard, CASE label1 WHEN 'Light vehicles' THEN 0 ELSE 1 END AS slot, service, geo, date, v2019, v2022
  FROM t WHERE label2 IS NULL AND label1 IN ('Light vehicles', 'Heavy vehicles')
  UNION ALL SELECT 'arrivals', 0, service, geo, date, v2019, v2022 FROM a WHERE measure = 'Arrivals')
SELECT dashboard, slot, service AS office, geo AS region, date, '2019' AS column_name, v2019 AS value FROM years
UNION ALL SELECT dashboard, slot, service, geo, date, '2022', v2022 FROM years
UNION ALL SELECT 'mobility', 0, country_region_code, sub_region_1, date, 'retail', retail FROM m
UNION ALL SELECT 'mobility', 0, country_region_code, sub_region_1, date, 'workplaces', workplaces FROM m
UNION ALL SELECT 'mobility', 0, country_region_code, sub_region_1, date, 'residential', residential FROM m
"""

"""Reference SQL (DuckDB dialect) for the check of the daily inputs."""

from tallyline.plans.feeds_sql import CURRENT_OBSERVATIONS_SQL
from tallyline.plans.text_sql import INGEST_MOBILITY_REPORT_SQL, READ_CROSSTAB_SQL, READ_PUBLISHED_TABLE_SQL
from tallyline.plans.workbooks_sql import VALIDATE_WORKBOOKS_SQL

CHECK_DAILY_INPUTS_SQL = f"""
WITH books AS ({VALIDATE_WORKBOOKS_SQL}), movement AS ({INGEST_MOBILITY_REPORT_SQL}), feed AS ({CURRENT_OBSERVATIONS_SQL}),
cards AS ({READ_CROSSTAB_SQL}), history AS ({READ_PUBLISHED_TABLE_SQL}),
dates AS (
  SELECT file_name, max(DATE '1899-12-30' + CAST(floor(CAST(cell_value AS DOUBLE)) AS INTEGER)) AS latest FROM sheet_cells
  WHERE cell_type = 'n' AND col_no = 1 AND (contains(file_name, '/patronage-') AND row_no > 5
    OR contains(file_name, '/confidence-') AND sheet_name = 'Confidence' AND row_no > 7)
  GROUP BY file_name),
card_dates AS (
  SELECT file_name, max(CAST(try_strptime(header || '-' || CASE WHEN col_no < 48 THEN '2020' WHEN col_no < 100 THEN '2021' ELSE '2022' END,
    '%b-%d-%Y') AS DATE)) AS latest FROM cards WHERE value IS NOT NULL GROUP BY file_name),
dated AS (
  SELECT 'mobility' AS source, c AS item, latest FROM (SELECT DISTINCT country_region_code AS c FROM mobility_daily)
    LEFT JOIN (SELECT country_region_code AS c, max(date) AS latest FROM movement GROUP BY c) USING (c)
  UNION ALL
  SELECT 'feed', item, latest FROM (SELECT DISTINCT service || ' ' || resource_id AS item FROM observations WHERE resource_id IN ('TRF01', 'ARR02'))
    LEFT JOIN (SELECT service || ' ' || resource_id AS item, max(period) AS latest FROM feed WHERE value IS NOT NULL GROUP BY item) USING (item)
  UNION ALL
  SELECT 'card_spending', file_name, latest FROM (SELECT DISTINCT file_name FROM crosstab_lines WHERE file_name LIKE '%-weekly.csv')
    LEFT JOIN card_dates USING (file_name)
  UNION ALL
  SELECT 'history', workbook, latest FROM (SELECT DISTINCT workbook FROM published_cells WHERE contains(workbook, '-dashboard-transport-'))
    LEFT JOIN (SELECT workbook, max(date) AS latest FROM history GROUP BY workbook) USING (workbook))
SELECT 'workbook' AS source, file_name AS item, layout_ok AS usable, latest FROM books LEFT JOIN dates USING (file_name)
WHERE kind IN ('confidence', 'patronage')
UNION ALL SELECT source, item, latest IS NOT NULL, latest FROM dated
"""

"""Reference SQL (DuckDB dialect) for the workbook jobs in ``tallyline.plans.workbooks``."""

_SERIAL = "DATE '1899-12-30' + CAST(floor({x}) AS INTEGER)"
_QLABEL = "CAST(year({d}) AS VARCHAR) || ' Q' || CAST(quarter({d}) AS VARCHAR)"

READ_SHEET_RANGE_SQL = f"""
WITH s AS (SELECT * FROM sheet_cells WHERE sheet_name = 'Unemployment' AND col_no BETWEEN 1 AND 3),
h AS (SELECT file_name, sheet_no, col_no, cell_value AS header FROM s WHERE row_no = 4),
b AS (SELECT * FROM s WHERE row_no > 4),
r AS (SELECT DISTINCT file_name, sheet_no, row_no FROM b),
g AS (SELECT r.*, c.col_no FROM r CROSS JOIN (SELECT unnest(range(1, 4)) AS col_no) c)
SELECT g.file_name, CAST(g.row_no AS INTEGER) AS row_no, CAST(g.col_no AS INTEGER) AS col_no,
  COALESCE(h.header, 'Unnamed: ' || CAST(g.col_no - 1 AS VARCHAR)) AS header, b.cell_value AS text,
  CASE WHEN b.cell_type = 'n' THEN TRY_CAST(b.cell_value AS DOUBLE) END AS number,
  CASE WHEN b.cell_type = 'n' AND regexp_matches(b.number_format, 'y|d|mmm')
       THEN {_SERIAL.format(x="TRY_CAST(b.cell_value AS DOUBLE)")} END AS date
FROM g LEFT JOIN b USING (file_name, sheet_no, row_no, col_no) LEFT JOIN h USING (file_name, sheet_no, col_no)
"""

REGIONAL_UNEMPLOYMENT_RATE_SQL = f"""
WITH f AS (SELECT *, CASE WHEN cell_type = 'n' THEN TRY_CAST(cell_value AS DOUBLE) END AS num FROM sheet_cells
  WHERE regexp_full_match(file_name, '[^/]+/unemployment-.*\\.xlsx') AND sheet_name = 'Unemployment'),
reg AS (SELECT file_name, sheet_no, cell_value AS region FROM f WHERE row_no = 4 AND col_no = 2),
r AS (
  SELECT file_name, sheet_no, row_no, max(num) FILTER (WHERE col_no = 1) AS serial,
    max(num) FILTER (WHERE col_no = 2) AS region_rate, max(num) FILTER (WHERE col_no = 3) AS rest_rate
  FROM f WHERE row_no >= 5 AND col_no IN (1, 2, 3) GROUP BY ALL)
SELECT split_part(r.file_name, '/', 1) AS office, reg.region, {_SERIAL.format(x="serial")} AS date,
  {_QLABEL.format(d=_SERIAL.format(x="serial"))} AS quarter, region_rate, rest_rate
FROM r LEFT JOIN reg USING (file_name, sheet_no)
WHERE serial IS NOT NULL AND region_rate IS NOT NULL AND rest_rate IS NOT NULL
"""

CONFIDENCE_INDICES_SQL = f"""
WITH f AS (SELECT *, CASE WHEN cell_type = 'n' THEN TRY_CAST(cell_value AS DOUBLE) END AS num FROM sheet_cells
  WHERE regexp_full_match(file_name, '[^/]+/confidence-survey\\.xlsx') AND sheet_name = 'Confidence'),
r AS (
  SELECT file_name, sheet_no, row_no, max(num) FILTER (WHERE col_no = 1) AS serial,
    max(num) FILTER (WHERE col_no = 2) AS consumer_index, max(num) FILTER (WHERE col_no = 3) AS business_confidence
  FROM f WHERE row_no >= 8 AND col_no IN (1, 2, 3) GROUP BY ALL),
d AS (SELECT *, {_SERIAL.format(x="serial")} AS date FROM r)
SELECT split_part(file_name, '/', 1) AS office, date, {_QLABEL.format(d="date")} AS quarter,
  consumer_index, business_confidence
FROM d
WHERE (CAST(serial IS NOT NULL AS INTEGER) + CAST(consumer_index IS NOT NULL AS INTEGER)
       + CAST(business_confidence IS NOT NULL AS INTEGER)) >= 2
  AND date >= DATE '2000-01-01'
"""

VALIDATE_WORKBOOKS_SQL = """
WITH c AS (
  SELECT *, CASE WHEN contains(file_name, '/unemployment-') THEN 'unemployment'
                 WHEN contains(file_name, '/confidence-') THEN 'confidence'
                 WHEN contains(file_name, '/patronage-') THEN 'patronage' ELSE 'other' END AS kind
  FROM sheet_cells),
c2 AS (
  SELECT *, CASE kind WHEN 'unemployment' THEN 4 WHEN 'confidence' THEN 7 WHEN 'patronage' THEN 5 END AS hdr,
    CASE kind WHEN 'unemployment' THEN sheet_name = 'Unemployment' WHEN 'confidence' THEN sheet_name = 'Confidence'
              WHEN 'patronage' THEN true ELSE false END AS checked
  FROM c),
sheets AS (
  SELECT file_name, sheet_no, kind,
    bool_or(row_no = hdr AND col_no = 2 AND cell_type = 's') AS c2,
    bool_or(row_no = hdr AND col_no = 3 AND cell_type = 's') AS c3,
    bool_or(row_no = hdr AND cell_value = 'Business Date') AS bd,
    bool_or(row_no = hdr AND cell_value = 'Total') AS tot,
    count(DISTINCT row_no) FILTER (WHERE row_no > hdr AND col_no = 1 AND cell_type = 'n') AS rows_
  FROM c2 WHERE checked GROUP BY ALL),
per_file AS (
  SELECT file_name, bool_and(CASE WHEN kind = 'patronage' THEN bd AND tot ELSE c2 AND c3 END) AS all_ok,
    sum(rows_) AS rows_
  FROM sheets GROUP BY file_name),
files AS (SELECT DISTINCT file_name, kind FROM c)
SELECT files.file_name, files.kind, (files.kind <> 'other' AND COALESCE(per_file.all_ok, false)) AS layout_ok,
  CAST(COALESCE(per_file.rows_, 0) AS BIGINT) AS data_rows
FROM files LEFT JOIN per_file USING (file_name)
"""

_STACK = """
, p AS (SELECT * FROM sheet_cells WHERE contains(file_name, '/patronage-')),
pos AS (
  SELECT file_name, sheet_no, min(col_no) FILTER (WHERE cell_value = 'Business Date') AS date_col,
    min(col_no) FILTER (WHERE cell_value = 'Total') AS total_col
  FROM p WHERE row_no = 5 AND cell_value IN ('Business Date', 'Total') GROUP BY ALL),
r AS (
  SELECT p.file_name, p.sheet_no, p.row_no,
    max(TRY_CAST(p.cell_value AS DOUBLE)) FILTER (WHERE p.col_no = pos.date_col) AS serial,
    max(TRY_CAST(p.cell_value AS DOUBLE)) FILTER (WHERE p.col_no = pos.total_col) AS total
  FROM p LEFT JOIN pos USING (file_name, sheet_no) WHERE p.row_no > 5 GROUP BY ALL),
st AS (
  SELECT file_name, CAST(sheet_no AS INTEGER) AS sheet_no, CAST(row_no AS INTEGER) AS row_no,
    CAST(row_number() OVER (PARTITION BY file_name ORDER BY sheet_no, row_no) - 1 AS BIGINT) AS seq,
    DATE '1899-12-30' + CAST(floor(serial) AS INTEGER) AS business_date, total
  FROM r)
"""

STACK_WORKBOOK_SHEETS_SQL = "WITH dummy AS (SELECT 1)" + _STACK + "SELECT * FROM st"

PATRONAGE_SMOOTHED_SQL = "WITH dummy AS (SELECT 1)" + _STACK + """
, rev AS (
  SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY sheet_no DESC, row_no DESC) - 1 AS BIGINT)
    AS seq, business_date, total FROM st)
SELECT file_name, seq, business_date, total,
  CASE WHEN count(total) OVER w = 7 THEN round_even(avg(total) OVER w, 0) END AS smoothed
FROM rev WINDOW w AS (PARTITION BY file_name ORDER BY seq ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

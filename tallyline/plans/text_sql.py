r"""Reference SQL (DuckDB dialect) for the crosstab, mobility, link and published-table jobs."""

# Cleaned, non-empty crosstab lines split into unquoted CSV fields.
_CROSSTAB = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r+$', '') AS line
  FROM crosstab_lines),
f AS (
  SELECT file_name, line_no,
    list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
      lambda x: CASE WHEN regexp_full_match(x, '".*"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS fields
  FROM l WHERE line <> ''),
hdr AS (
  SELECT file_name, CAST(i - 1 AS INTEGER) AS col_no, fields[i + 2] AS header
  FROM (SELECT file_name, fields, unnest(range(1, length(fields) - 1)) AS i FROM f WHERE line_no = 1)),
body AS (
  SELECT file_name, line_no, fields[1] AS row_label, CAST(i - 1 AS INTEGER) AS col_no, fields[i + 2] AS txt
  FROM (SELECT file_name, line_no, fields, unnest(range(1, length(fields) - 1)) AS i FROM f WHERE line_no <> 1)),
longr AS (
  SELECT b.file_name, b.line_no, b.row_label, b.col_no, h.header,
    CASE WHEN regexp_full_match(trim(b.txt), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(b.txt) AS DOUBLE) END AS value
  FROM body b LEFT JOIN hdr h USING (file_name, col_no))
"""

READ_CROSSTAB_SQL = _CROSSTAB + "SELECT file_name, row_label, col_no, header, value FROM longr"

CARD_SPENDING_INDEX_SQL = _CROSSTAB + r"""
, x AS (SELECT *, split_part(file_name, '/', 1) AS office, split_part(file_name, '/', -1) AS fname FROM longr),
nat AS (SELECT office, col_no, value / 100 AS national_change FROM x
  WHERE fname = 'card-spend-national-weekly.csv' AND row_label = 'Total')
SELECT x.office, x.row_label AS region,
  CAST(try_strptime(x.header || '-' || CAST(CASE WHEN x.col_no < 48 THEN 2020 WHEN x.col_no < 100 THEN 2021 ELSE 2022 END
    AS VARCHAR), '%b-%d-%Y') AS DATE) AS date,
  x.value / 100 AS region_change, nat.national_change
FROM x LEFT JOIN nat USING (office, col_no)
WHERE x.fname = 'card-spend-regional-weekly.csv'
"""

_MOBILITY_DATE = r"""CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END"""

INGEST_MOBILITY_REPORT_SQL = f"""
SELECT country_region_code, country_region, sub_region_1, sub_region_2, metro_area, iso_3166_2_code,
  CAST(census_fips_code AS DOUBLE) AS census_fips_code, d AS date,
  retail_and_recreation_percent_change_from_baseline, grocery_and_pharmacy_percent_change_from_baseline,
  parks_percent_change_from_baseline, transit_stations_percent_change_from_baseline,
  workplaces_percent_change_from_baseline, residential_percent_change_from_baseline
FROM (SELECT *, {_MOBILITY_DATE} AS d FROM (SELECT DISTINCT * FROM mobility_daily)) WHERE d IS NOT NULL
"""

_M = ["retail_and_recreation", "grocery_and_pharmacy", "parks", "transit_stations", "workplaces", "residential"]


def _mobility(place: list[str], measures: list[str], where: str, since: str | None, rename: dict) -> str:
    p = ", ".join(place)
    maxes = ", ".join(f"max({m}_percent_change_from_baseline) AS {m}" for m in measures)
    means = ", ".join(
        f"CASE WHEN count({m}) OVER w = 7 THEN avg({m}) OVER w / 100 END AS {rename.get(m, m)}" for m in measures
    )
    tail = f" WHERE date >= DATE '{since}'" if since else ""
    return f"""
WITH d AS (SELECT *, {_MOBILITY_DATE} AS dd FROM mobility_daily WHERE {where}),
pd AS (SELECT {p}, dd AS date, {maxes} FROM d WHERE dd IS NOT NULL GROUP BY {p}, dd),
sm AS (SELECT {p}, date, {means} FROM pd WINDOW w AS (PARTITION BY {p} ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT * FROM sm{tail}
"""


MOBILITY_ROLLING_ALL_SQL = _mobility(
    ["country_region_code", "sub_region_1", "sub_region_2", "metro_area"], _M, "true", None, {}
)

MOBILITY_SMOOTHED_SQL = _mobility(
    ["country_region_code", "sub_region_1"], ["retail_and_recreation", "workplaces", "residential"],
    "sub_region_1 IS NOT NULL AND sub_region_2 IS NULL AND metro_area IS NULL", "2021-01-01",
    {"retail_and_recreation": "retail"},
)

EXTRACT_DOWNLOAD_LINK_SQL = r"""
WITH v AS (
  SELECT page_id, url,
    regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<script\b.*?</script\s*>', '', 'g') AS h
  FROM landing_pages),
a AS (
  SELECT page_id, url,
    list_filter(regexp_extract_all(h, '(?is)<a\s[^>]*?\bhref\s*=\s*["'']([^"''>]*)["'']', 1),
      lambda x: regexp_matches(x, 'Labour-force-release-'))[1] AS href
  FROM v)
SELECT page_id, url,
  CASE WHEN regexp_matches(href, '^https?://') THEN href
       WHEN starts_with(href, '/') AND regexp_extract(url, '^(https?://[^/]+)', 1) <> ''
         THEN regexp_extract(url, '^(https?://[^/]+)', 1) || href END AS link
FROM a
"""

READ_PUBLISHED_TABLE_SQL = r"""
WITH c AS (SELECT * FROM published_cells WHERE contains(workbook, '-dashboard-transport-') AND sheet_no = 2),
h AS (SELECT workbook, col_no, cell_text AS col FROM c WHERE row_no = 0),
b AS (SELECT c.workbook, c.row_no, h.col, nullif(c.cell_text, '') AS t FROM c LEFT JOIN h USING (workbook, col_no)
  WHERE c.row_no >= 1),
r AS (SELECT workbook, row_no, max(t) FILTER (WHERE col = 'Date') AS d, max(t) FILTER (WHERE col = '2019') AS a,
  max(t) FILTER (WHERE col = '2022') AS b FROM b GROUP BY ALL)
SELECT workbook, CAST(row_no AS INTEGER) AS row_no,
  COALESCE(
    CASE WHEN regexp_full_match(trim(d), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(d), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(d), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(trim(d), '%Y/%m/%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(d), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(d), '%d/%m/%Y') AS DATE) END)
    AS date,
  CASE WHEN regexp_full_match(trim(replace(a, ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(a, ',', '')) AS DOUBLE) END
    AS v2019,
  CASE WHEN regexp_full_match(trim(replace(b, ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(b, ',', '')) AS DOUBLE) END
    AS v2022
FROM r
"""

CLEAR_PUBLISHED_SQL = """
SELECT workbook, sheet_no, row_no, col_no, cell_text FROM published_cells
WHERE NOT (contains(workbook, '-dashboard-transport-') AND sheet_no = 0) OR row_no = 0
"""

TRANSIT_PATRONAGE_REFRESH_SQL = r"""
WITH p AS (SELECT * FROM sheet_cells WHERE regexp_full_match(file_name, '[^/]+/patronage-.*\.xlsx')),
r AS (
  SELECT file_name, sheet_no, row_no,
    max(TRY_CAST(cell_value AS DOUBLE)) FILTER (WHERE col_no = 1) AS serial,
    max(TRY_CAST(cell_value AS DOUBLE)) FILTER (WHERE col_no = 5) AS total
  FROM p WHERE row_no > 5 GROUP BY ALL),
rev AS (
  SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY sheet_no DESC, row_no DESC) AS seq,
    DATE '1899-12-30' + CAST(floor(serial) AS INTEGER) AS d, total FROM r),
sm AS (
  SELECT file_name, seq, d, CASE WHEN count(total) OVER w = 7 THEN round_even(avg(total) OVER w, 0) END AS smoothed
  FROM rev WINDOW w AS (PARTITION BY file_name ORDER BY seq ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
fresh AS (
  SELECT lower(split_part(file_name, '/', 1)) || '-dashboard-transport-' ||
      regexp_extract(file_name, '/patronage-(.*)\.xlsx$', 1) AS workbook,
    row_number() OVER (PARTITION BY file_name ORDER BY seq) - 1 AS pos, smoothed
  FROM sm WHERE year(d) = 2022),
c AS (SELECT * FROM published_cells WHERE contains(workbook, '-dashboard-transport-') AND sheet_no = 2),
h AS (SELECT workbook, col_no, cell_text AS col FROM c WHERE row_no = 0),
b AS (SELECT c.workbook, c.row_no, h.col, nullif(c.cell_text, '') AS t FROM c LEFT JOIN h USING (workbook, col_no)
  WHERE c.row_no >= 1),
hist AS (SELECT workbook, row_no, max(t) FILTER (WHERE col = 'Date') AS d, max(t) FILTER (WHERE col = '2019') AS a
  FROM b GROUP BY ALL)
SELECT hist.workbook, CAST(hist.row_no AS INTEGER) AS row_no,
  CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS date,
  CASE WHEN regexp_full_match(trim(replace(a, ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(a, ',', '')) AS DOUBLE) END
    AS v2019,
  fresh.smoothed AS v2022
FROM hist LEFT JOIN fresh ON fresh.workbook = hist.workbook AND fresh.pos = hist.row_no - 1
"""

MOBILITY_QUARANTINE_SQL = f"""
SELECT *, 'unparseable date' AS reason FROM mobility_daily WHERE ({_MOBILITY_DATE}) IS NULL
"""

r"""Reference SQL (DuckDB dialect) for the page jobs in ``tallyline.plans.pages``."""

# Parsed pages: counted when status 200 and the body is JSON with a value array.
PAGES_CTE = """
WITH p AS (
  SELECT *, COALESCE(http_status = 200 AND json_valid(body) AND json_type(body, '$.value') = 'ARRAY', false) AS counted,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$."@odata.nextLink"') END AS next_link
  FROM feed_pages),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM p WHERE counted) WHERE rn = 1)
"""


def _records(source: str) -> str:
    return rf"""
, idx AS (
  SELECT page_id, service, endpoint, body, unnest(range(CAST(json_array_length(body, '$.value') AS BIGINT))) AS i FROM {source}),
recs AS (SELECT page_id, service, endpoint, i, json_extract(body, '$.value[' || i || ']') AS e FROM idx),
typed AS (
  SELECT page_id, CAST(i AS INTEGER) AS rec_no, service, endpoint,
    json_extract_string(e, '$.ResourceID') AS resource_id, json_extract_string(e, '$.Geo') AS geo,
    json_extract_string(e, '$.Label1') AS label1, json_extract_string(e, '$.Label2') AS label2,
    json_extract_string(e, '$.Measure') AS measure, json_extract_string(e, '$.Unit') AS unit,
    json_extract_string(e, '$.NullReason') AS null_reason,
    left(json_extract_string(e, '$.Period'), 10) AS p10,
    json_type(e, '$.Value') AS vt, json_extract_string(e, '$.Value') AS vs
  FROM recs)
SELECT page_id, rec_no, service, endpoint, resource_id, geo, label1, label2, measure, unit, null_reason,
  COALESCE(
    CASE WHEN regexp_full_match(p10, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(p10, '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(p10, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN CAST(try_strptime(p10, '%Y/%m/%d') AS DATE) END)
    AS period,
  CASE WHEN vt IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(vs AS DOUBLE)
       WHEN vt = 'VARCHAR' AND regexp_full_match(trim(vs), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(vs) AS DOUBLE) END
    AS value
FROM typed
"""


INGEST_OBSERVATION_PAGES_SQL = PAGES_CTE + _records("latest")

FIRST_PAGE_RECORDS_SQL = PAGES_CTE + r"""
, firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY service ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM p WHERE http_status = 200 AND NOT regexp_matches(request_url, '[?&]\$skip=')) WHERE rn = 1 AND counted)
""" + _records("firsts")

PAGE_CHAIN_REPORT_SQL = PAGES_CTE + """
, totals AS (
  SELECT service, count(*) AS pages, count(*) FILTER (WHERE http_status <> 200) AS failed FROM p GROUP BY service),
refetch AS (
  SELECT service, count(*) FILTER (WHERE n >= 2) AS refetched_urls FROM (
    SELECT service, request_url, count(*) AS n FROM p WHERE http_status = 200 GROUP BY ALL) GROUP BY service),
chains AS (
  SELECT l.service, count(*) AS counted_urls, sum(json_array_length(l.body, '$.value')) AS records,
    count(*) FILTER (WHERE l.next_link IS NULL) AS last_pages,
    count(*) FILTER (WHERE l.next_link IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM latest t WHERE t.service = l.service AND t.request_url = l.next_link)) AS dangling
  FROM latest l GROUP BY l.service)
SELECT t.service, t.pages, t.failed, CAST(COALESCE(r.refetched_urls, 0) AS BIGINT) AS refetched_urls,
  CAST(COALESCE(c.counted_urls, 0) AS BIGINT) AS counted_urls, CAST(COALESCE(c.records, 0) AS BIGINT) AS records,
  COALESCE(c.dangling = 0 AND c.last_pages = 1, false) AS complete
FROM totals t LEFT JOIN refetch r USING (service) LEFT JOIN chains c USING (service)
"""

REGIONAL_PRICE_CHANGE_SQL = "WITH recs AS (" + INGEST_OBSERVATION_PAGES_SQL + """),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY service, resource_id, geo, label1, label2, measure, period
      ORDER BY page_id DESC, rec_no DESC) AS rn
    FROM recs WHERE period IS NOT NULL) WHERE rn = 1),
f AS (
  SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY service, resource_id, geo, label1, label2, measure
    ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM cur)
SELECT service, resource_id, geo, label1, label2, measure, period, value,
  filled / nullif(lag(filled, 52) OVER (PARTITION BY service, resource_id, geo, label1, label2, measure ORDER BY period), 0) - 1
    AS growth_52
FROM f
"""

PAGE_QUARANTINE_SQL = """
SELECT page_id, service, request_url, fetched_at, http_status,
  CASE WHEN http_status <> 200 THEN 'http status' ELSE 'unreadable body' END AS reason, body
FROM feed_pages
WHERE NOT COALESCE(http_status = 200 AND json_valid(body) AND json_type(body, '$.value') = 'ARRAY', false)
"""

PAGE_FETCH_STATUS_SQL = PAGES_CTE + """
, own AS (
  SELECT service, request_url AS url, count(*) AS attempts, bool_or(counted) AS landed,
    arg_max(http_status, (fetched_at, page_id)) AS last_status, max(fetched_at) AS last_attempt_at
  FROM p GROUP BY ALL),
pages AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY service, request_url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM p WHERE counted) WHERE rn = 1),
links AS (
  SELECT service, next_link AS url, min(request_url) AS linked_from FROM pages WHERE next_link <> '' GROUP BY ALL)
SELECT service, url, CASE WHEN landed THEN 'landed' WHEN attempts > 0 THEN 'failed' ELSE 'unfetched' END AS state,
  COALESCE(attempts, 0) AS attempts, last_status, last_attempt_at, linked_from
FROM own FULL JOIN links USING (service, url)
"""

REGIONAL_PRICE_INDEX_SQL = "WITH recs AS (" + INGEST_OBSERVATION_PAGES_SQL + """),
monthly AS (
  SELECT service, geo, label1, CAST(date_trunc('month', period) AS DATE) AS month, avg(value) AS price FROM recs
  WHERE resource_id = 'PRC11' AND geo IS NOT NULL AND label1 IS NOT NULL AND period IS NOT NULL AND value > 0 GROUP BY ALL),
base AS (SELECT service, geo, label1, avg(price) AS base FROM monthly WHERE year(month) = 2019 GROUP BY ALL),
i AS (
  SELECT service, geo, month, count(*) AS items, 100 * exp(avg(ln(price / base))) AS price_index
  FROM monthly JOIN base USING (service, geo, label1) GROUP BY ALL)
SELECT i.service, i.geo, i.month, i.items, i.price_index, i.price_index / e.price_index - 1 AS annual_change
FROM i LEFT JOIN i e ON e.service = i.service AND e.geo = i.geo AND e.month = i.month - INTERVAL 1 YEAR
"""

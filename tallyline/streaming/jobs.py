"""Incremental versions of the ingest and current-value jobs.

Each job has a ``*_step`` that wires a stream to its outputs under a state
folder (``<state>/checkpoint`` plus change logs), and a ``read_*`` that
resolves the change logs into the current result. Once every input row has
arrived the result equals the batch job on the whole table, whatever the
arrival order, batching or restarts in between.

State layout and cost at scale: each micro batch of feed records is reduced by
itself and logged; the record fetched last wins when the log is read or
compacted, so the latest values need no state beside the log. The jobs with
rolling means and slots keep current values in Structured Streaming's state
store (one row per key, checkpointed), so each micro batch touches only its own
keys. Rolling means are recomputed for the series that
changed in the batch, reading their current rows back from the change log, and
only the rows whose frame holds a changed row are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans import feeds
from tallyline.plans.feeds import trailing_mean_rounded
from tallyline.plans.mobility import smoothed_measures, smoothed_regions
from tallyline.sinks import catalogue, storage
from tallyline.sinks import publish as K
from tallyline.sources import feed_pages as P
from tallyline.sources import mobility as M
from tallyline.sources import observations as O
from tallyline.sources import releases as R
from tallyline.sources.tables import table_path
from tallyline.streaming.incremental import ChangeLog, in_reach, run_available_now, table_stream


# Result columns, for reads before any batch has written.
RELEASE_SHAPE = (
    "archive string, member string, line_no long, series_reference string, period date, quarter string, value double, "
    "suppressed string, status string, units string, magnitude int, subject string, group_name string, "
    "series_title_1 string, series_title_2 string, series_title_3 string, series_title_4 string, series_title_5 string"
)
RECORD_SHAPE = (
    "page_id long, rec_no int, service string, endpoint string, resource_id string, geo string, label1 string, "
    "label2 string, measure string, unit string, null_reason string, period date, value double"
)
FETCH_SHAPE = "page_id long, request_url string, fetched_at timestamp_ntz"
VALUE_SHAPE = (
    "service string, resource_id string, geo string, label1 string, label2 string, measure string, period date, value double"
)
CURRENT_SHAPE = f"{VALUE_SHAPE}, unit string, fetched_at timestamp_ntz"
MOBILITY_SHAPE = ", ".join([*(f"{c} string" for c in M.PLACE), "date date", *(f"{c} double" for c in M.MEASURES)])


# --- release rows: stateless typing ----------------------------------------------


def release_ingest_step(spark: SparkSession, source: str, state: str, max_files: int | None = None) -> None:
    """Type newly landed release rows; quarantine malformed periods."""
    typed_log, quarantine_log = ChangeLog(f"{state}/typed"), ChangeLog(f"{state}/quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        typed_log.write(R.typed_release_rows(batch), batch_id)
        quarantine_log.write(R.quarantined_release_rows(batch), batch_id)

    run_available_now(table_stream(spark, source, max_files), process, f"{state}/checkpoint")


def read_release_ingest(spark: SparkSession, state: str) -> DataFrame:
    df = ChangeLog(f"{state}/typed").read(spark, RELEASE_SHAPE)
    return df.select(*R.TYPED_COLUMNS)


def stream_release_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Release rows typed as they land, resumable without loss or duplicates."""
    state = storage.work_dir(spark, "stream_release_ingest")
    release_ingest_step(spark, table_path(root, "release_rows"), state)
    return read_release_ingest(spark, state)


# --- feed pages: a later refetch of a URL replaces the earlier one -------------


def page_ingest_step(spark: SparkSession, source: str, state: str, max_files: int | None = None) -> None:
    """Explode counted pages into records and log every fetch, also those without records."""
    records_log, fetches_log = ChangeLog(f"{state}/records"), ChangeLog(f"{state}/fetches")
    quarantine_log = ChangeLog(f"{state}/quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = P.parsed_pages(batch)
        counted = parsed.where(F.col("counted"))
        records_log.write(P.explode_records(counted), batch_id)
        fetches_log.write(counted.select("page_id", "request_url", "fetched_at"), batch_id)
        quarantine_log.write(
            parsed.where(~F.col("counted")).select("page_id", "service", "request_url", "fetched_at", "http_status"),
            batch_id,
        )

    run_available_now(table_stream(spark, source, max_files), process, f"{state}/checkpoint")


def read_page_ingest(spark: SparkSession, state: str) -> DataFrame:
    """Records of the winning fetch of every URL (latest fetch, then highest page)."""
    recs = ChangeLog(f"{state}/records").read(spark, RECORD_SHAPE)
    winners = P.winning_pages(ChangeLog(f"{state}/fetches").read(spark, FETCH_SHAPE), "request_url")
    return recs.join(winners, "page_id", "left_semi").select(*P.RECORD_COLUMNS)


def stream_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Feed pages ingested as they land; refetches replace earlier fetches."""
    state = storage.work_dir(spark, "stream_page_ingest")
    page_ingest_step(spark, table_path(root, "feed_pages"), state)
    return read_page_ingest(spark, state)


# --- current observations: upserts by fetch time ------------------------------


def _current_updates(stream: DataFrame, resources=None) -> DataFrame:
    typed = O.typed_observations(stream).where(F.col("period").isNotNull())
    if resources:
        typed = typed.where(F.col("resource_id").isin(list(resources)))
    best = F.max(F.struct(F.col("fetched_at"), F.col("value"), F.col("unit"))).alias("__best")
    return typed.groupBy(*O.KEY).agg(best)


def _flatten_current(df: DataFrame) -> DataFrame:
    return df.select(*O.KEY, "__best.value", "__best.unit", "__best.fetched_at")


def latest_observations_step(
    spark: SparkSession, source: str, state: str, max_files: int | None = None, compact_every: int = 16
) -> None:
    """Upsert newly landed records into the current table (a change log)."""
    log = _latest_log(state, compact_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        log.write(O.current_observations(batch), batch_id)
        log.maybe_compact(spark, batch_id)

    run_available_now(table_stream(spark, source, max_files), process, f"{state}/checkpoint")


def _latest_log(state: str, compact_every: int = 16) -> ChangeLog:
    return ChangeLog(f"{state}/current", O.KEY, compact_every, resolve=O.reduce_current)


def read_latest_observations(spark: SparkSession, state: str) -> DataFrame:
    return _latest_log(state).read_latest(spark, CURRENT_SHAPE).select(*O.CURRENT_COLUMNS)


def stream_latest_observations(spark: SparkSession, root: str) -> DataFrame:
    """Current observation values maintained as records arrive late, revised or repeated."""
    state = storage.work_dir(spark, "stream_latest_observations")
    latest_observations_step(spark, table_path(root, "observations"), state)
    return read_latest_observations(spark, state)


# --- traffic rolling mean: recompute changed series --------------------------------


def traffic_rolling_step(
    spark: SparkSession, source: str, state: str, max_files: int | None = None, compact_every: int = 16
) -> None:
    """Upsert traffic records, then write the 7-row means that the changed rows reach."""
    current_log = ChangeLog(f"{state}/current", O.KEY, compact_every, bucket_by=O.SERIES)
    means_log = ChangeLog(f"{state}/means", O.KEY, compact_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        current_log.write(_flatten_current(batch), batch_id)
        # Read the batch back from its written folder instead of recomputing it.
        written = current_log.read_batch(spark, batch_id)
        if written is None:
            return
        changed = written.select(*O.SERIES).distinct()
        # At most `buckets` values: the folders to read back for the changed series.
        touched = [r[0] for r in written.select("bucket").distinct().collect()]
        latest = current_log.read_latest(spark, buckets=touched, keep_batch=True)
        current = latest.join(changed, _match(latest, changed, O.SERIES), "left_semi")
        reached = current.select(*O.KEY, "value", in_reach(O.SERIES, "period", 7, batch_id).alias("reached"), "batch_id")
        means = trailing_mean_rounded(reached, O.SERIES).where("reached")
        means_log.write(means.select(*O.KEY, "value", "avg_7"), batch_id)
        current_log.maybe_compact(spark, batch_id)
        means_log.maybe_compact(spark, batch_id)

    stream = _current_updates(table_stream(spark, source, max_files), ["TRF01"])
    run_available_now(stream, process, f"{state}/checkpoint", output_mode="update")


def _match(left: DataFrame, right: DataFrame, cols):
    """Null-safe equality on ``cols``: a NULL label matches only NULL."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def read_traffic_rolling(spark: SparkSession, state: str) -> DataFrame:
    return ChangeLog(f"{state}/means", O.KEY).read_latest(spark, f"{VALUE_SHAPE}, avg_7 double").select(*O.KEY, "value", "avg_7")


def stream_traffic_rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    """7-row trailing mean of every traffic series, corrected as late or revised rows arrive."""
    state = storage.work_dir(spark, "stream_traffic_rolling_mean")
    traffic_rolling_step(spark, table_path(root, "observations"), state)
    return read_traffic_rolling(spark, state)


# --- mobility rolling means -----------------------------------------------------------


def mobility_step(
    spark: SparkSession, source: str, state: str, max_files: int | None = None, compact_every: int = 16
) -> None:
    """Upsert place-days, then write the 7-row means that the changed days reach."""
    place_day = [*M.PLACE, "date"]
    days_log = ChangeLog(f"{state}/days", place_day, compact_every, bucket_by=M.PLACE)
    means_log = ChangeLog(f"{state}/means", place_day, compact_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        days_log.write(batch, batch_id)
        # Read the batch back from its written folder instead of recomputing it.
        written = days_log.read_batch(spark, batch_id)
        if written is None:
            return
        changed = written.select(*M.PLACE).distinct()
        # At most `buckets` values: the folders to read back for the changed places.
        touched = [r[0] for r in written.select("bucket").distinct().collect()]
        days = days_log.read_latest(spark, buckets=touched, keep_batch=True).drop("bucket")
        days = days.join(changed, _match(days, changed, M.PLACE), "left_semi")
        days = days.withColumn("reached", in_reach(M.PLACE, "date", 7, batch_id))
        means_log.write(smoothed_measures(days, M.PLACE, M.MEASURES, ["reached"]).where("reached").drop("reached"), batch_id)
        days_log.maybe_compact(spark, batch_id)
        means_log.maybe_compact(spark, batch_id)

    raw = table_stream(spark, source, max_files)
    typed = raw.withColumn("date", M.report_date("date")).where(F.col("date").isNotNull())
    days = typed.groupBy(*M.PLACE, "date").agg(*[F.max(c).alias(c) for c in M.RAW_MEASURES])
    run_available_now(days, process, f"{state}/checkpoint", output_mode="update")


def read_mobility(spark: SparkSession, state: str) -> DataFrame:
    means = ChangeLog(f"{state}/means", [*M.PLACE, "date"]).read_latest(spark, MOBILITY_SHAPE)
    return means.select(*M.PLACE, "date", *M.MEASURES)


def stream_mobility_smoothed(spark: SparkSession, root: str) -> DataFrame:
    """Seven-row means of all six measures kept current as report rows arrive."""
    state = storage.work_dir(spark, "stream_mobility_smoothed")
    mobility_step(spark, table_path(root, "mobility_daily"), state)
    return read_mobility(spark, state)


# --- dashboard slots kept current -----------------------------------------------------

TRANSPORT_LABELS = {0: "Light vehicles", 1: "Heavy vehicles"}
SLOT_SHAPE = "office string, region string, date date, column_name string, value double"


def _long_slot(table: DataFrame, office: str, region: str, columns: dict[str, str]) -> DataFrame:
    """A slot as one row per table row and value column, null values included."""
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(c).alias("value")) for c, name in columns.items()]))
    return table.select(F.col(office).alias("office"), F.col(region).alias("region"), "date", cells.alias("cell")).select(
        "office", "region", "date", "cell.column_name", "cell.value"
    )


YEARS = {"v2019": "2019", "v2022": "2022"}


def traffic_slot(current: DataFrame, label: str) -> DataFrame:
    """Smoothed counts of one kind of vehicle, base year beside later year."""
    rows = feeds.road_traffic_overlay_of(current.where((F.col("label1") == label) & F.col("label2").isNull()))
    return _long_slot(rows, "service", "geo", YEARS)


def arrivals_slot(current: DataFrame) -> DataFrame:
    """Border arrivals, base year beside later year."""
    return _long_slot(feeds.border_arrivals_overlay_of(current.where(F.col("measure") == "Arrivals")), "service", "geo", YEARS)


def movement_slot(days: DataFrame) -> DataFrame:
    """Smoothed movement of every region."""
    return _long_slot(smoothed_regions(days), "country_region_code", "sub_region_1", {c: c for c in ("retail", "workplaces", "residential")})


def _fingerprint(df: DataFrame) -> tuple:
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(20)"))).first())


def publish_changed(spark: SparkSession, tables: dict[tuple[str, int], DataFrame], store: str) -> list[tuple[str, int]]:
    """Publish the tables that differ from what their slots hold, all at once; returns those slots.

    A slot whose table came out the same keeps its version."""
    changed = {}
    for slot, table in tables.items():
        draft = f"{K.slot_path(store, *slot)}/version={storage.new_version()}"
        table.write.parquet(draft)
        held = K.read_slot(spark, store, *slot)
        if held is None or _fingerprint(spark.read.parquet(draft)) != _fingerprint(held):
            changed[slot] = draft
        else:
            storage.remove_own(spark, draft)
    if changed:
        catalogue.switch(spark, store, {f"{workbook}/{slot}": path for (workbook, slot), path in changed.items()})
        catalogue.remove_superseded(spark, store)
    return list(changed)


def feed_slots_step(spark: SparkSession, source: str, state: str, store: str, max_files: int | None = None, compact_every: int = 16) -> None:
    """Upsert traffic and border records, then publish the slots that they changed."""
    log = ChangeLog(f"{state}/current", O.KEY, compact_every)
    slots = {("transport", n): (F.col("label1") == label) & F.col("label2").isNull() & (F.col("resource_id") == "TRF01") for n, label in TRANSPORT_LABELS.items()}
    slots["arrivals", 0] = (F.col("resource_id") == "ARR02") & (F.col("label1") == "Total") & (F.col("measure") == "Arrivals")

    def process(batch: DataFrame, batch_id: int) -> None:
        log.write(_flatten_current(batch), batch_id)
        written = spark.read.schema(CURRENT_SHAPE).parquet(f"{log.path}/batch_id={batch_id:012d}")
        touched = written.agg(*[F.count_if(chosen).alias(f"n{i}") for i, chosen in enumerate(slots.values())]).first()
        current = log.read_latest(spark)
        tables = {
            (workbook, n): arrivals_slot(current) if workbook == "arrivals" else traffic_slot(current, TRANSPORT_LABELS[n])
            for (workbook, n), rows in zip(slots, touched, strict=True) if rows
        }
        publish_changed(spark, tables, store)
        log.maybe_compact(spark, batch_id)

    stream = _current_updates(table_stream(spark, source, max_files), ["TRF01", "ARR02"])
    run_available_now(stream, process, f"{state}/checkpoint", output_mode="update")


def movement_slot_step(spark: SparkSession, source: str, state: str, store: str, max_files: int | None = None, compact_every: int = 16) -> None:
    """Upsert the days of whole regions from the movement report, then publish their slot if it changed."""
    log = ChangeLog(f"{state}/days", [*M.REGION, "date"], compact_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        publish_changed(spark, {("mobility", 0): movement_slot(log.read_latest(spark))}, store)
        log.maybe_compact(spark, batch_id)

    days = M.place_days(M.whole_regions(table_stream(spark, source, max_files)), M.REGION)
    run_available_now(days, process, f"{state}/checkpoint", output_mode="update")


def read_dashboard_slots(spark: SparkSession, store: str) -> DataFrame:
    """Every slot that the streams keep current, as one long table."""
    out = spark.createDataFrame([], f"dashboard string, slot int, {SLOT_SHAPE}")
    for workbook, slot in [("mobility", 0), ("transport", 0), ("transport", 1), ("arrivals", 0)]:
        table = K.read_slot(spark, store, workbook, slot)
        if table is not None:
            out = out.unionByName(table.select(F.lit(workbook).alias("dashboard"), F.lit(slot).alias("slot"), "*"))
    return out


def stream_dashboard_publish(spark: SparkSession, root: str) -> DataFrame:
    """Movement, traffic and arrivals slots published as streamed records change them."""
    state = storage.work_dir(spark, "stream_dashboard_publish")
    feed_slots_step(spark, table_path(root, "observations"), f"{state}/feed", f"{state}/slots")
    movement_slot_step(spark, table_path(root, "mobility_daily"), f"{state}/movement", f"{state}/slots")
    return read_dashboard_slots(spark, f"{state}/slots")

"""The weekly and daily dashboard refreshes.

Each refresh first merges the feed's new batches into the stored current table
(``feed``, by default in the store), which both can share. It lands its other
shared inputs once, gates workbook readers on their layout check, and publishes
each table to its numbered slot; all slots switch together. Returned is the publish manifest: one row per slot with the
table name and the number of rows published.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans import crosstabs, feeds, inputs, mobility, published, releases, workbooks
from tallyline.sinks import merged, storage
from tallyline.sinks import publish as K
from tallyline.sources import observations as O
from tallyline.sources import releases as R
from tallyline.sources import sheets as X
from tallyline.sources.links import download_links
from tallyline.sources.tables import read_table

WEEKLY_WORKBOOK = "weekly-dashboard"
DAILY_WORKBOOK = "daily-dashboard"
CHECKS_WORKBOOK = "data-checks"


def _manifest(spark: SparkSession, workbook: str, names: Mapping[int, str], written: Mapping[int, str]) -> DataFrame:
    """One row per published slot: workbook, slot, table name and rows, read
    back from the committed versions (one job for all slots)."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(workbook).alias("workbook"), F.lit(slot).alias("slot"), F.lit(names[slot]).alias("table"),
            F.col("rows").cast("bigint"),
        )
        for slot, path in sorted(written.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _land(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    """Write a shared input once and read it back: every table derived from it
    scans the written copy, and its lineage is cut should an executor be lost."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _current_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Current feed values from the stored table, after merging what has landed since the last refresh."""
    obs = read_table(spark, root, "observations")
    merged.merge_batches(spark, obs, feed)
    stored = merged.read_current(spark, feed)
    return O.current_observations(obs) if stored is None else stored


def _publish_as_cells(spark: SparkSession, tables: Mapping[int, DataFrame], workbook: str, store: str) -> None:
    """Also publish every slot as display cells (one job for all slots),
    rows ordered by all columns in table order."""
    cells = None
    for slot, df in sorted(tables.items()):
        c = K.to_cells(df, workbook, slot, df.columns)
        cells = c if cells is None else cells.unionByName(c)
    K.publish_cells(spark, cells, store)


def _direction(df: DataFrame, direction: str) -> DataFrame:
    return df.where(F.col("direction") == direction).drop("direction")


def weekly_dashboard_refresh(spark: SparkSession, root: str, store: str | None = None, cells: bool = False, feed: str | None = None) -> DataFrame:
    """Ingest releases and feeds, compute the sixteen weekly tables and publish them
    (with ``cells``, also as display cells under ``<store>/cells``)."""
    store = store or storage.work_dir(spark, "weekly")
    landed = f"{store}/landed/{storage.new_version()}"
    R.write_release_table(releases.typed_releases(spark, root), f"{landed}/typed_releases")
    typed = spark.read.parquet(f"{landed}/typed_releases")
    cur = _current_feed(spark, root, feed or f"{store}/feed")
    sheets = read_table(spark, root, "sheet_cells")
    checks = _land(X.layout_report(sheets), f"{landed}/layouts", spark)
    good = X.valid_cells(sheets, checks)
    # Both directions are published from one pass over the ports.
    levels, growth = (_land(f(cur), f"{landed}/{f.__name__}", spark) for f in (feeds.port_trade_levels_of, feeds.port_trade_growth_of))
    tables = {
        0: ("labour_force_levels", K.with_formats(releases.labour_force_levels_of(typed),
                                                  {"active_labour_force": "#,##0", "participation_rate": "0.0%"})),
        1: ("labour_force_growth", K.with_formats(releases.labour_force_growth_of(typed), {"growth_rate": "0.0%"})),
        2: ("regional_unemployment_rate", K.with_formats(workbooks.unemployment_rates(good), {"region_rate": "0.0%"})),
        3: ("employment_growth", releases.employment_growth_of(typed)),
        4: ("employment_levels", releases.employment_levels_of(typed)),
        5: ("benefit_recipients", K.with_formats(feeds.benefit_recipients_of(cur), {"total": "#,##0"})),
        6: ("youth_neet_by_location", releases.youth_neet_by_location_of(typed)),
        7: ("youth_neet_by_age", releases.youth_neet_by_age_of(typed)),
        8: ("confidence_indices", workbooks.confidence_series(good, "2000-01-01")),
        9: ("building_consents_annual", K.with_formats(releases.building_consents_annual_of(typed),
                                                       {"residential_annual": "$#,###"})),
        10: ("building_consents_growth", releases.building_consents_growth_of(typed)),
        11: ("export_levels", _direction(levels, "exports")),
        12: ("import_levels", _direction(levels, "imports")),
        13: ("export_growth", _direction(growth, "exports")),
        14: ("import_growth", _direction(growth, "imports")),
        15: ("release_links", download_links(read_table(spark, root, "landing_pages"))),
    }
    slots = f"{store}/slots"
    written = K.publish(spark, {n: df for n, (_, df) in tables.items()}, slots, WEEKLY_WORKBOOK)
    if cells:
        published_slots = {n: K.read_slot(spark, slots, WEEKLY_WORKBOOK, n) for n in tables}
        _publish_as_cells(spark, published_slots, WEEKLY_WORKBOOK, f"{store}/cells")
    check_written = K.publish(spark, {0: checks}, slots, CHECKS_WORKBOOK)
    manifest = _manifest(spark, WEEKLY_WORKBOOK, {n: name for n, (name, _) in tables.items()}, written)
    return manifest.unionByName(_manifest(spark, CHECKS_WORKBOOK, {0: "validate_workbooks"}, check_written))


def daily_dashboard_refresh(spark: SparkSession, root: str, store: str | None = None, cells: bool = False, feed: str | None = None) -> DataFrame:
    """Refresh confidence, mobility, patronage, traffic, arrivals and card-spend tables
    (with ``cells``, also as display cells under ``<store>/cells``).

    The report on the inputs is published too. Inputs that cannot be used stay
    out; a slot that would be left without any input keeps its former table."""
    store = store or storage.work_dir(spark, "daily")
    cur = _current_feed(spark, root, feed or f"{store}/feed")
    sheets, landed = read_table(spark, root, "sheet_cells"), f"{store}/landed/{storage.new_version()}"
    layouts = _land(X.layout_report(sheets), f"{landed}/layouts", spark)
    report = _land(inputs.check_daily_inputs(spark, root, cur, layouts), f"{landed}/input_report", spark)
    held = inputs.held_slots(report)
    dated = report.where("source = 'history' and usable").select(F.col("item").alias("workbook"))
    histories = read_table(spark, root, "published_cells").join(dated, "workbook", "left_semi")
    good = X.valid_cells(sheets, layouts)
    tables = {
        0: ("confidence_indices", workbooks.confidence_series(good, "2021-01-01")),
        1: ("mobility_smoothed", K.with_formats(mobility.mobility_smoothed(spark, root), {"retail": "0%"})),
        2: ("road_traffic_overlay", K.with_formats(feeds.road_traffic_overlay_of(cur), {"date": "dd-mmm"})),
        3: ("border_arrivals_overlay", K.with_formats(feeds.border_arrivals_overlay_of(cur), {"date": "dd-mmm"})),
        4: ("card_spending_index", crosstabs.card_spending(read_table(spark, root, "crosstab_lines"))),
        5: ("transit_patronage_refresh", published.refreshed_history(good, histories)),
    }
    tables = {n: table for n, table in tables.items() if n not in held}
    slots = f"{store}/slots"
    written = K.publish(spark, {n: df for n, (_, df) in tables.items()}, slots, DAILY_WORKBOOK)
    if cells:
        published_slots = {n: K.read_slot(spark, slots, DAILY_WORKBOOK, n) for n in tables}
        _publish_as_cells(spark, published_slots, DAILY_WORKBOOK, f"{store}/cells")
    published.refresh_patronage_history(spark, root, f"{store}/transport", layouts)
    check_written = K.publish(spark, {0: layouts, 1: report}, slots, CHECKS_WORKBOOK)
    manifest = _manifest(spark, DAILY_WORKBOOK, {n: name for n, (name, _) in tables.items()}, written)
    return manifest.unionByName(_manifest(spark, CHECKS_WORKBOOK, {0: "validate_workbooks", 1: "check_daily_inputs"}, check_written))

"""Dashboard refreshes publish every table to its slot and gate workbook readers."""

import tempfile

from tallyline.plans import dashboards
from tallyline.sinks import publish as K
from tallyline.sources import sheets


def test_weekly_refresh_publishes_sixteen_tables(spark, small_root):
    store = tempfile.mkdtemp(prefix="tallyline-dash-test-")
    manifest = dashboards.weekly_dashboard_refresh(spark, small_root, store).collect()
    weekly = sorted(r.slot for r in manifest if r.workbook == dashboards.WEEKLY_WORKBOOK)
    assert weekly == list(range(16))
    levels = K.read_slot(spark, f"{store}/slots", dashboards.WEEKLY_WORKBOOK, 0)
    assert levels.schema["participation_rate"].metadata == {"format": "0.0%"}
    counts = {r.table: r.rows for r in manifest}
    assert counts["labour_force_levels"] == levels.count()


def test_daily_refresh_publishes_each_slot(spark, small_root):
    store = tempfile.mkdtemp(prefix="tallyline-dash-test-")
    manifest = dashboards.daily_dashboard_refresh(spark, small_root, store).collect()
    assert sorted(r.table for r in manifest) == sorted([
        "confidence_indices", "mobility_smoothed", "road_traffic_overlay", "border_arrivals_overlay",
        "card_spending_index", "transit_patronage_refresh", "validate_workbooks", "check_daily_inputs",
    ])
    assert K.read_cells(spark, f"{store}/transport") is not None


def test_daily_refresh_as_cells(spark, small_root):
    store = tempfile.mkdtemp(prefix="tallyline-dash-test-")
    published = dashboards.daily_dashboard_refresh(spark, small_root, store, cells=True).collect()
    manifest = {r.slot: r.rows for r in published if r.workbook == dashboards.DAILY_WORKBOOK}
    cells = K.read_cells(spark, f"{store}/cells")
    for slot, rows in manifest.items():
        in_slot = cells.where(cells.sheet_no == slot)
        assert in_slot.where(in_slot.row_no == 0).count() > 0
        data_rows = in_slot.where(in_slot.row_no > 0).select("row_no").distinct().count()
        assert data_rows <= rows


def test_daily_refresh_checks_workbook_layouts_once(spark, small_root, monkeypatch):
    reports, layout_report = [], sheets.layout_report
    monkeypatch.setattr(sheets, "layout_report", lambda cells: reports.append(1) or layout_report(cells))
    dashboards.daily_dashboard_refresh(spark, small_root, tempfile.mkdtemp(prefix="tallyline-dash-test-"))
    assert len(reports) == 1


def test_weekly_port_slots_are_read_from_one_pass(spark, small_root, monkeypatch):
    read, publish = [], K.publish

    def seen(spark, tables, *rest):
        read.extend(tables[n].inputFiles() for n in (11, 12, 13, 14) if n in tables)
        return publish(spark, {n: tables[n] for n in (11, 12, 13, 14) if n in tables} or tables, *rest)

    monkeypatch.setattr(K, "publish", seen)
    dashboards.weekly_dashboard_refresh(spark, small_root, tempfile.mkdtemp(prefix="tallyline-dash-test-"))
    assert len(read) == 4 and all(files and all("/port_trade_" in f for f in files) for files in read)

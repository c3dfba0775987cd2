"""Operators and functions on small hand-built inputs, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyline.functions import dates, formats, numbers
from tallyline.operators import align, reshape, series
from tallyline.sources import crosstab


def _series(spark):
    values = [100.0, 110.0, None, 130.0, 0.0, 150.0, None, 170.0, 180.0]
    rows = [("k", i + 1, v) for i, v in enumerate(values)]
    # Rows are handed over shuffled: results must depend on the order column only.
    rows = rows[::2] + rows[1::2]
    return spark.createDataFrame(rows, "key string, period int, value double")


def _col(df, name):
    return [r[name] for r in df.orderBy("period").collect()]


def test_pct_change_fills_both_sides_and_nulls_zero_base(spark):
    out = series.pct_change(_series(spark), ["value"], 4, ["key"], "period", out={"value": "g"})
    got = [None if v is None else round(v, 6) for v in _col(out, "g")]
    assert got == [None, None, None, None, -1.0, 0.363636, 0.363636, 0.307692, None]


def test_diff_does_not_fill(spark):
    out = series.diff(_series(spark), ["value"], 4, ["key"], "period", out={"value": "d"})
    assert _col(out, "d") == [None, None, None, None, -100.0, 40.0, None, 40.0, 180.0]


def test_rolling_sum_needs_a_full_frame(spark):
    out = series.rolling_sum(_series(spark), ["value"], 2, ["key"], "period", out={"value": "s"})
    assert _col(out, "s") == [None, 210.0, None, None, 130.0, 150.0, None, None, 350.0]


def test_forward_fill_leaves_leading_nulls(spark):
    df = spark.createDataFrame([("k", 1, None), ("k", 2, 5.0), ("k", 3, None)], "key string, period int, value double")
    out = series.forward_fill(df, ["value"], ["key"], "period", suffix="_f")
    assert _col(out, "value_f") == [None, 5.0, 5.0]


def test_pivot_mean_averages_repeats_and_drops_empty_periods(spark):
    df = spark.createDataFrame(
        [(1, "x", 1.0), (1, "x", 3.0), (2, "x", None), (3, "y", 5.0)], "period int, status string, value double"
    )
    out = reshape.pivot_mean(df, ["period"], "status", "value", {"x": "x", "y": "y"})
    got = {r.period: (r.x, r.y) for r in out.collect()}
    assert got == {1: (2.0, None), 3: (None, 5.0)}


def test_release_period_and_quarter(spark):
    df = spark.createDataFrame([("2020.09",), ("2020.10",), ("2020.3",), (" 2020.12 ",), ("2020.13",)], "p string")
    out = df.select(dates.release_period("p").alias("d"), dates.quarter_label(dates.release_period("p")).alias("q"))
    rows = [(r.d, r.q) for r in out.collect()]
    assert rows == [
        (dt.date(2020, 9, 1), "2020 Q3"), (dt.date(2020, 10, 1), "2020 Q4"), (None, None),
        (dt.date(2020, 12, 1), "2020 Q4"), (None, None),
    ]


def test_feed_period_layouts_are_strict(spark):
    texts = ["2020-01-05", " 2020/01/06 ", "01/07/2020", "2020-02-30", "2020-1-5", "n/a", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r.d for r in df.select(dates.feed_period("p").alias("d")).collect()]
    assert got == [dt.date(2020, 1, 5), dt.date(2020, 1, 6), dt.date(2020, 1, 7), None, None, None, None, None]


def test_plain_number_rejects_placeholders(spark):
    texts = ["..", "", "1d", "NaN", "1,234", "1e3", " -2.5 ", "S"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(numbers.plain_number("t").alias("v")).collect()]
    assert got == [None, None, None, None, None, None, -2.5, None]
    grouped = [r.v for r in df.select(numbers.grouped_number("t").alias("v")).collect()]
    assert grouped[4] == 1234.0


def test_round_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,)], "x double")
    assert [r.r for r in df.select(numbers.round_half_even("x").alias("r")).collect()] == [2.0, 4.0, -2.0]


def test_piecewise_scale_and_assign_year(spark):
    df = spark.range(15).withColumn("v", F.lit(1000.0))
    got = [r.s for r in df.select(series.piecewise_scale("v", "id", [9, 14], [0.395, 0.43, 0.49]).alias("s")).orderBy("s").collect()]
    assert got == [395.0] * 9 + [430.0] * 5 + [490.0]
    pos = spark.createDataFrame([(47,), (48,), (99,), (100,)], "p int")
    years = [r.y for r in pos.select(series.assign_year("p", 2020, [48, 100]).alias("y")).collect()]
    assert years == [2020, 2021, 2021, 2022]


def test_join_by_position(spark):
    left = spark.createDataFrame([("k", 1, "a"), ("k", 2, "b"), ("k", 3, "c")], "key string, o int, l string")
    right = spark.createDataFrame([("k", 10, 1), ("k", 20, 2)], "key string, o2 int, r int")
    out = align.join_by_position(left, right, ["key"], "o", "o2")
    assert sorted((r.l, r.r) for r in out.collect()) == [("a", 1), ("b", 2), ("c", None)]


def test_year_overlay_pairs_by_position(spark):
    rows = [("k", dt.date(2019, 1, d), float(d)) for d in (1, 2, 3)] + [("k", dt.date(2022, 1, d), 10.0 * d) for d in (1, 3)]
    df = spark.createDataFrame(rows, "key string, period date, value double")
    out = align.year_overlay(df, ["key"], "period", "value", 2019, 2022)
    got = sorted((r.date.day, r.base_value, r.other_value) for r in out.collect())
    assert got == [(1, 1.0, 10.0), (2, 2.0, 30.0), (3, 3.0, None)]


def test_display_formats(spark):
    df = spark.createDataFrame([(1234.5, 0.125, dt.date(2020, 9, 1), -2.5)], "n double, p double, d date, m double")
    out = df.select(
        formats.format_number_text("n", "#,##0").alias("a"),
        formats.format_number_text("p", "0%").alias("b"),
        formats.format_date_text("d", "dd-mmm-yy").alias("c"),
        formats.format_number_text("m", "#,##0").alias("e"),
    ).first()
    assert (out.a, out.b, out.c, out.e) == ("1,235", "13%", "01-Sep-20", "-3")


def test_crosstab_lines_quotes_bom_and_cr(spark):
    # Made-up cross-tab file for the test.
    lines = spark.createDataFrame(
        [
            ("o/f.csv", 1, "\ufeffCategory,Unit,Feb-02,Feb-02\r"),
            ("o/f.csv", 2, '"Rest, of country",Percent,1.5,..\r'),
            ("o/f.csv", 3, ""),
        ],
        "file_name string, line_no int, line_text string",
    )
    got = sorted((r.row_label, r.col_no, r.header, r.value) for r in crosstab.long_rows(lines).collect())
    assert got == [("Rest, of country", 0, "Feb-02", 1.5), ("Rest, of country", 1, "Feb-02", None)]


def test_windows_do_not_depend_on_partitioning(spark):
    df = _series(spark)
    a = series.rolling_mean(df, ["value"], 2, ["key"], "period", out={"value": "m"})
    b = series.rolling_mean(df.repartition(5), ["value"], 2, ["key"], "period", out={"value": "m"})
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


@pytest.mark.parametrize("pattern,expected", [("dd-mmm", "dd-MMM"), ("yyyy-mm-dd", "yyyy-MM-dd")])
def test_spreadsheet_date_patterns(pattern, expected):
    assert formats.spreadsheet_date_pattern(pattern) == expected


def test_cleaning_operators(spark):
    from tallyline.operators import clean

    df = spark.createDataFrame(
        [(dt.date(1999, 12, 31), 1.0, None, 0.0), (dt.date(2000, 1, 1), None, None, 2.0), (dt.date(2000, 4, 1), 3.0, 4.0, None)],
        "d date, a double, b double, c double",
    )
    assert [r.d for r in clean.from_quarter(df, "d", "2000 Q1").orderBy("d").collect()] == [dt.date(2000, 1, 1), dt.date(2000, 4, 1)]
    assert [r.d for r in clean.from_quarter(df, "d", "2000 Q2").collect()] == [dt.date(2000, 4, 1)]
    assert clean.filter_period(df, "d", "2000-01-01", "2000-01-01").count() == 1
    assert [r.d for r in clean.drop_sparse(df, 2, ["a", "b", "c"]).orderBy("d").collect()] == [dt.date(1999, 12, 31), dt.date(2000, 4, 1)]
    assert [r.c for r in clean.blank_zeros(df, ["c"]).orderBy("d").collect()] == [None, 2.0, None]

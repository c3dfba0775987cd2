"""Indicator jobs over the open-data feed records (``observations``).

Every job starts from the *current* table: per exact series and period the
record fetched last (see ``tallyline.sources.observations``). Filters on
``resource_id`` are applied to the raw scan, so Parquet skips the other
data sets before anything is shuffled.

Shuffle plan, shared by the window jobs: one exchange of the records on the
series key; the aggregation to current values and every later window or
aggregation grouped by a superset of the series key run in the same stage.
Jobs without such a window exchange by series and period instead, so that a
long series is spread as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import quarter_label
from tallyline.functions.formats import format_date_text, format_number_text
from tallyline.functions.numbers import round_half_even, safe_growth
from tallyline.operators import series as S
from tallyline.operators.align import year_overlay
from tallyline.operators.reshape import row_total
from tallyline.sinks import merged, storage
from tallyline.sources import observations as O
from tallyline.sources.tables import read_table

SERIES = O.SERIES
ORDER = "period"


def _obs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def _current(spark: SparkSession, root: str, resources=None, exclude=None, spread=O.KEY) -> DataFrame:
    obs = _obs(spark, root)
    if resources is not None:
        obs = obs.where(F.col("resource_id").isin(list(resources)))
    if exclude is not None:
        obs = obs.where(~F.col("resource_id").isin(list(exclude)))
    return O.current_observations(obs, spread)


# --- current values -------------------------------------------------------------


def current_observations(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every feed series and period."""
    return O.current_observations(_obs(spark, root))


def observation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Feed records whose period text does not parse, kept with the raw text."""
    return O.bad_period_rows(_obs(spark, root))


def merge_daily_batches(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge each day's fetched records into the stored current table; returns the journal of all merged batches."""
    store = store or storage.work_dir(spark, "merged")
    merged.merge_batches(spark, _obs(spark, root), store)
    return merged.read_journal(spark, store)


# --- per-series windows ---------------------------------------------------------


def trailing_mean_rounded(cur: DataFrame, keys, n: int = 7, out: str = "avg_7") -> DataFrame:
    """``n``-row trailing mean of ``value`` per series, rounded half to even;
    NULL unless all ``n`` rows exist with values."""
    return S.rolling_mean(cur, ["value"], n, keys, ORDER, out={"value": out}).withColumn(
        out, round_half_even(F.col(out))
    )


def rolling_mean_daily(spark: SparkSession, root: str) -> DataFrame:
    """Seven-row trailing mean of every daily feed series, rounded to whole units."""
    cur = _current(spark, root, O.DAILY, spread=SERIES)
    return trailing_mean_rounded(cur, SERIES).select(*SERIES, "period", "value", "avg_7")


def forward_fill_series(spark: SparkSession, root: str) -> DataFrame:
    """Carry the last known value forward over missing values in every series."""
    cur = _current(spark, root, spread=SERIES)
    return cur.withColumn("filled", S.filled("value", SERIES, ORDER)).select(*SERIES, "period", "value", "filled")


def pct_change_series(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year growth of monthly series over 12 rows, after forward fill."""
    cur = _current(spark, root, O.MONTHLY)
    out = S.pct_change(cur, ["value"], 12, SERIES, ORDER, out={"value": "growth_12"})
    return out.select(*SERIES, "period", "value", "growth_12")


def diff_series(spark: SparkSession, root: str) -> DataFrame:
    """Change in level of weekly series on 52 rows earlier, without filling."""
    cur = _current(spark, root, O.WEEKLY)
    out = S.diff(cur, ["value"], 52, SERIES, ORDER, out={"value": "change_52"})
    return out.select(*SERIES, "period", "value", "change_52")


def annual_totals(cur: DataFrame) -> DataFrame:
    return S.rolling_sum(cur, ["value"], 12, SERIES, ORDER, out={"value": "annual_12"})


def rolling_annual_total(spark: SparkSession, root: str) -> DataFrame:
    """Trailing twelve-row totals of monthly series, NULL until twelve values exist."""
    cur = _current(spark, root, O.MONTHLY)
    return annual_totals(cur).select(*SERIES, "period", "value", "annual_12")


def every_third_month(spark: SparkSession, root: str) -> DataFrame:
    """Rolling monthly totals reduced to every third row of each series."""
    annual = annual_totals(_current(spark, root, O.MONTHLY)).where(F.col("annual_12").isNotNull())
    kept = S.every_nth(annual, 3, SERIES, ORDER, out="pos")
    return kept.select(
        *SERIES, "period", quarter_label("period").alias("quarter"), "annual_12", F.col("pos").cast("bigint")
    )


# --- overlays -------------------------------------------------------------------


def year_overlay_all(spark: SparkSession, root: str, base_year: int = 2019, other_year: int = 2022) -> DataFrame:
    """Base year beside a comparison year for every daily series, by position within the year."""
    cur = _current(spark, root, O.DAILY, spread=SERIES)
    return year_overlay(cur, SERIES, "period", "value", base_year, other_year)


def road_traffic_overlay(spark: SparkSession, root: str, base_year: int = 2019, other_year: int = 2022) -> DataFrame:
    """Smoothed traffic counts of the base year beside the later year.

    Smoothing runs over the whole series first, so early January uses
    December of the year before."""
    return road_traffic_overlay_of(_current(spark, root, ["TRF01"]), base_year, other_year)


def road_traffic_overlay_of(cur: DataFrame, base_year: int = 2019, other_year: int = 2022) -> DataFrame:
    """Traffic overlay from a current-observations frame."""
    keys = ["service", "geo", "label1", "label2"]
    smooth = trailing_mean_rounded(cur.where(F.col("resource_id") == "TRF01"), keys, out="smoothed")
    return year_overlay(smooth, keys, "period", "smoothed", base_year, other_year, "date", "v2019", "v2022")


def border_arrivals_overlay(spark: SparkSession, root: str, base_year: int = 2019, other_year: int = 2022) -> DataFrame:
    """Daily border movements of the base year beside the later year, unsmoothed."""
    return border_arrivals_overlay_of(_current(spark, root, ["ARR02"]), base_year, other_year)


def border_arrivals_overlay_of(cur: DataFrame, base_year: int = 2019, other_year: int = 2022) -> DataFrame:
    """Arrivals overlay from a current-observations frame."""
    keys = ["service", "geo", "measure"]
    rows = cur.where((F.col("resource_id") == "ARR02") & (F.col("label1") == "Total"))
    return year_overlay(rows, keys, "period", "value", base_year, other_year, "date", "v2019", "v2022")


# --- residuals and headlines ----------------------------------------------------

NATIONAL = "All regions"


def feed_rest_of_country(spark: SparkSession, root: str) -> DataFrame:
    """National total minus each region, for every regional feed series."""
    on = ["service", "resource_id", "label1", "label2", "measure", "period"]
    # Regions and their national total are dealt out together, so each row finds its total in its own partition.
    cur = _current(spark, root, exclude=["CRG01"], spread=on)
    total = F.max(F.when(F.col("geo") == NATIONAL, F.col("value"))).over(Window.partitionBy(*on))
    regional = cur.withColumn("national", total).where(F.col("geo") != NATIONAL)
    return regional.select(*SERIES, "period", "value", "national", (F.col("national") - F.col("value")).alias("rest"))


def headline_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest value of every series, the value a year earlier and the change."""
    cur = _current(spark, root, spread=SERIES).where(F.col("value").isNotNull())
    w = Window.partitionBy(*SERIES)
    marked = cur.withColumn("__target", F.add_months(F.max("period").over(w), -12))
    pair = F.struct(F.col("period").alias("p"), F.col("value").alias("v"))
    agg = marked.groupBy(*SERIES).agg(
        F.max(pair).alias("__latest"),
        F.max(F.when(F.col("period") <= F.col("__target"), pair)).alias("__ago"),
    )
    return agg.select(
        *SERIES,
        F.col("__latest.p").alias("latest_period"),
        F.col("__latest.v").alias("latest_value"),
        F.col("__ago.p").alias("year_ago_period"),
        F.col("__ago.v").alias("year_ago_value"),
        safe_growth(F.col("__latest.v"), F.col("__ago.v")).alias("change"),
    )


# --- approximate summaries ------------------------------------------------------


def approx_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of values per data set, measure and year.

    ``percentile_approx`` is a mergeable sketch, so partial aggregation keeps a
    hot group from landing whole on one reducer."""
    cur = _current(spark, root).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    out = cur.groupBy("resource_id", "measure", F.year("period").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q")
    )
    return out.select(
        "resource_id", "measure", F.col("year").cast("int"), "n",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
    )


def approx_series_count(spark: SparkSession, root: str, rsd: float = 0.007) -> DataFrame:
    """Estimated number of distinct series per data set, with exact row counts.

    HyperLogLog++ sketches merge map-side, so the job is one pass and one
    small shuffle however many rows a data set has. ``rsd=0.007`` selects
    2^15 registers (standard error about 0.6%), so a 2% bound is 3.5
    standard errors wide."""
    obs = _obs(spark, root)
    ident = F.struct("service", "geo", "label1", "label2", "measure")
    return obs.groupBy("resource_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(ident, rsd).cast("bigint").alias("approx_series")
    )


# --- data quality ---------------------------------------------------------------


def observation_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeats, bad periods, nulls, NaN, revisions and late rows per data set and office."""
    obs = _obs(spark, root).withColumn("__p", O.feed_period("period"))
    # One exchange by series and parsed period serves both the whole-row groups and the groups by key.
    # Spark's grouping treats NULLs as equal and NaN as equal.
    # All partitions are used, since both sets of groups are held in memory at once.
    rows = obs.repartition(O.partitions(obs), *SERIES, "__p").groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    late = F.col("fetched_at") > F.date_add(F.col("__p"), 90).cast("timestamp_ntz")
    keys = rows.groupBy(*SERIES, "__p").agg(
        F.sum(n).alias("n_rows"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(F.col("__p").isNull(), n).otherwise(0)).alias("bad_periods"),
        F.sum(F.when(F.col("value").isNull(), n).otherwise(0)).alias("null_values"),
        F.sum(F.when(F.isnan("value"), n).otherwise(0)).alias("nan_values"),
        F.sum(F.when(F.col("__p").isNotNull() & late, n).otherwise(0)).alias("late_rows"),
        # Two fetch times make a revision.
        (F.col("__p").isNotNull() & (F.min("fetched_at") < F.max("fetched_at"))).cast("int").alias("revised_keys"),
    )
    counts = ["n_rows", "repeated_rows", "bad_periods", "null_values", "nan_values", "revised_keys", "late_rows"]
    out = keys.groupBy("service", "resource_id").agg(*[F.sum(c).alias(c) for c in counts])
    return out.select(
        "service", "resource_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def _month_index(d):
    return F.year(d) * 12 + F.month(d)


def series_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing periods of every daily, weekly and monthly series.

    One aggregation per series. Weekly off-grid rows are found by counting
    rows per weekday residue and comparing with the first period's residue,
    so no window or self-join is needed."""
    cur = _current(spark, root, O.DAILY + O.WEEKLY + O.MONTHLY, spread=SERIES)
    epoch_day = F.datediff(F.col("period"), F.lit("1970-01-01").cast("date"))
    residue = F.pmod(epoch_day, F.lit(7))
    agg = cur.groupBy(*SERIES).agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("present"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).alias("null_values"),
        F.sum(F.when(F.col("period") != F.last_day("period"), 1).otherwise(0)).alias("__not_month_end"),
        F.array(*[F.sum(F.when(residue == r, 1).otherwise(0)) for r in range(7)]).alias("__by_residue"),
    )
    rid = F.col("resource_id")
    first, last = F.col("first_period"), F.col("last_period")
    first_residue = F.pmod(F.datediff(first, F.lit("1970-01-01").cast("date")), F.lit(7))
    off_grid = (
        F.when(rid.isin(O.DAILY), F.lit(0))
        .when(rid.isin(O.WEEKLY), F.col("present") - F.element_at("__by_residue", (first_residue + 1).cast("int")))
        .otherwise(F.col("__not_month_end"))
    )
    expected = (
        F.when(rid.isin(O.DAILY), F.datediff(last, first) + 1)
        .when(rid.isin(O.WEEKLY), F.floor(F.datediff(last, first) / 7) + 1)
        .otherwise(_month_index(last) - _month_index(first) + 1 - F.when(last != F.last_day(last), 1).otherwise(0))
    )
    out = agg.withColumns({"off_grid": off_grid.cast("bigint"), "expected": expected.cast("bigint")})
    out = out.withColumn("missing", F.col("expected") - (F.col("present") - F.col("off_grid")))
    return out.select(
        *SERIES, "first_period", "last_period",
        *[F.col(c).cast("bigint").alias(c) for c in ["present", "off_grid", "expected", "missing", "null_values"]],
    )


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Every series period published more than once, with first and latest value."""
    typed = O.typed_observations(_obs(spark, root)).where(F.col("period").isNotNull())
    # Earliest fetch, ties to the largest value (NULL lowest): minimise (ts, is_null, -value).
    first = F.min(F.struct(F.col("fetched_at").alias("t"), F.col("value").isNull().alias("z"), (-F.col("value")).alias("nv")))
    last = F.max(F.struct(F.col("fetched_at").alias("t"), F.col("value").alias("v")))
    agg = typed.repartition(*O.KEY).groupBy(*O.KEY).agg(
        F.count_distinct("fetched_at").alias("versions"), first.alias("__f"), last.alias("__l")
    )
    out = agg.where(F.col("versions") >= 2).select(
        *O.KEY,
        F.col("versions").cast("bigint"),
        F.col("__f.t").alias("first_fetched_at"),
        F.col("__l.t").alias("last_fetched_at"),
        (-F.col("__f.nv")).alias("first_value"),
        F.col("__l.v").alias("last_value"),
    )
    return out.withColumn("change", F.col("last_value") - F.col("first_value"))


def dedupe_records(obs: DataFrame) -> DataFrame:
    """Each distinct record once (whole-row equality; NULL = NULL, NaN = NaN)."""
    return obs.dropDuplicates()


def dedupe_observation_pages(spark: SparkSession, root: str) -> DataFrame:
    """Feed records with rows repeated by double-landed pages removed."""
    return dedupe_records(_obs(spark, root))


def write_deduplicated(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the de-duplicated record table."""
    dedupe_observation_pages(spark, root).write.mode("overwrite").parquet(out_path)


def format_columns(spark: SparkSession, root: str) -> DataFrame:
    """Current values and dates rendered as dashboard display text."""
    cur = _current(spark, root)
    return cur.select(
        *SERIES, "period", "value",
        format_number_text("value", "#,##0").alias("value_text"),
        format_date_text("period", "dd-mmm-yy").alias("period_text"),
    )


# --- weekly benefits ------------------------------------------------------------

# Regional shares of the national income-relief payment by row position:
# rows 0-8, rows 9-13, and every later row.
RELIEF_BREAKS = [9, 14]
RELIEF_SHARES = [0.395, 0.43, 0.49]


def benefit_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Weekly jobseeker recipients per area with a regional share of national income relief."""
    return benefit_recipients_of(_current(spark, root, ["BEN03", "INC04"]))


def benefit_recipients_of(cur: DataFrame) -> DataFrame:
    """Benefit table from a current-observations frame."""
    jobs = cur.where((F.col("resource_id") == "BEN03") & (F.col("label1") == "Jobseeker support")).select(
        "service", "geo", "period", F.coalesce(F.col("value"), F.lit(0.0)).alias("jobseekers")
    )
    relief_rows = cur.where(
        (F.col("resource_id") == "INC04") & (F.col("geo") == NATIONAL) & (F.col("label1") == "Total recipients")
    )
    pos = S.position(["service"], "period")
    relief = relief_rows.select(
        "service", "period",
        F.nullif(S.piecewise_scale(F.col("value"), pos, RELIEF_BREAKS, RELIEF_SHARES), F.lit(0.0)).alias("relief"),
    )
    joined = jobs.join(relief, ["service", "period"], "left")
    return joined.select("service", "geo", "period", "jobseekers", "relief", row_total(["jobseekers", "relief"]).alias("total"))


# --- port trade -----------------------------------------------------------------

# Direction, label1 and the value measure used for it.
TRADE_FLOWS = [("exports", "Exports", "Free on board value"), ("imports", "Imports", "Cost including insurance and freight")]
ALL_CARGO = "Total all cargo"
PORT_COLS = ["seaport", "airport", "region_ports", "rest_ports", "all_ports"]


def _port_quarter_rows(cur: DataFrame) -> DataFrame:
    """Quarter-end rows of rolling annual port values, before the warm-up drop."""
    flow = None
    for direction, label1, measure in TRADE_FLOWS:
        c = F.when((F.col("label1") == label1) & (F.col("measure") == measure), F.lit(direction))
        flow = c if flow is None else flow.when((F.col("label1") == label1) & (F.col("measure") == measure), F.lit(direction))
    rows = cur.withColumn("direction", flow).where(F.col("direction").isNotNull())
    label2 = F.col("label2")
    rows = rows.withColumns(
        {
            "kind": F.when(label2.endswith(" (sea)"), "sea").when(label2.endswith(" Airport"), "air")
            .when(label2 == ALL_CARGO, "all"),
            "region": F.when(label2.endswith(" (sea)"), F.expr("substring(label2, 1, length(label2) - 6)"))
            .when(label2.endswith(" Airport"), F.expr("substring(label2, 1, length(label2) - 8)")),
        }
    ).where(F.col("kind").isNotNull())
    keys = ["service", "direction"]
    ports = rows.where(F.col("kind") != "all")
    regions = (
        ports.groupBy(*keys, "region")
        .agg(F.count_distinct("kind").alias("__kinds"))
        .where(F.col("__kinds") == 2)
        .select(*keys, "region")
    )
    # The all-cargo series belongs to every region of its office and direction.
    totals = rows.where(F.col("kind") == "all").drop("region").join(regions, keys, "inner")
    region_rows = ports.join(regions, [*keys, "region"], "left_semi")
    both = region_rows.unionByName(totals.select(*region_rows.columns))
    rkeys = [*keys, "region"]
    wide = both.where(F.col("value").isNotNull()).groupBy(*rkeys, "period").agg(
        *[F.avg(F.when(F.col("kind") == k, F.col("value"))).alias(n) for k, n in [("sea", "seaport"), ("air", "airport"), ("all", "all_ports")]]
    )
    annual = S.rolling_sum(wide, ["seaport", "airport", "all_ports"], 12, rkeys, "period",
                           out={c: c for c in ["seaport", "airport", "all_ports"]})
    annual = annual.withColumns({c: F.col(c) * F.lit(1000.0) for c in ["seaport", "airport", "all_ports"]})
    annual = annual.withColumn("region_ports", F.col("seaport") + F.col("airport"))
    annual = annual.withColumn("rest_ports", F.col("all_ports") - F.col("region_ports"))
    complete = annual.dropna("any", subset=PORT_COLS)
    quarters = S.every_nth(complete, 3, rkeys, "period")
    return quarters.withColumn("quarter", quarter_label("period"))


def port_trade_levels(spark: SparkSession, root: str) -> DataFrame:
    """Rolling annual export and import values by port group at quarter ends."""
    return port_trade_levels_of(_current(spark, root, ["CRG01"]))


def _port_rows(cur: DataFrame) -> DataFrame:
    since = (F.col("resource_id") == "CRG01") & (F.col("period") >= F.lit("2006-04-01").cast("date"))
    return _port_quarter_rows(cur.where(since))


def port_trade_levels_of(cur: DataFrame) -> DataFrame:
    """Port levels from a current-observations frame."""
    rkeys = ["service", "direction", "region"]
    q = _port_rows(cur)
    return S.skip_rows(q, 4, rkeys, "period").select(*rkeys, "period", "quarter", *PORT_COLS)


def port_trade_growth(spark: SparkSession, root: str) -> DataFrame:
    """Annual growth of rolling annual port values at quarter ends."""
    return port_trade_growth_of(_current(spark, root, ["CRG01"]))


def port_trade_growth_of(cur: DataFrame) -> DataFrame:
    """Port growth from a current-observations frame."""
    rkeys = ["service", "direction", "region"]
    q = _port_rows(cur)
    g = q.withColumns({f"{c}_growth": safe_growth(F.col(c), S.lag(c, 4, rkeys, "period")) for c in PORT_COLS})
    cols = [f"{c}_growth" for c in PORT_COLS]
    return g.dropna("any", subset=cols).select(*rkeys, "period", "quarter", *cols)

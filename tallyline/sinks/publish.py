"""Publishing result tables to numbered slots of dashboard workbooks.

A *slot store* is a folder laid out as::

    <root>/workbook=<name>/slot=<n>/version=<id>/part-*.parquet

Publishing writes new versions beside the old ones, never to a folder that is
being read, and then switches all slots of the call at once (see
``tallyline.sinks.catalogue``). A stop at any point leaves the former slots,
and a rerun yields the same tables. Slots not named in a publish call are
untouched.

Published values keep their types; display formats travel as column
metadata (``StructField.metadata['format']``) and are rendered by
``tallyline.functions.formats`` where text is needed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.formats import DATE_FORMATS, format_date_text, format_number_text
from tallyline.operators.rownum import row_numbers
from tallyline.sinks import catalogue, storage

CELL_COLUMNS = ["workbook", "sheet_no", "row_no", "col_no", "cell_text"]


def slot_path(root: str, workbook: str, slot: int) -> str:
    return f"{root.rstrip('/')}/workbook={workbook}/slot={slot}"


def with_formats(df: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Attach display formats to columns as metadata; values are unchanged."""
    out = df
    for c, fmt in formats.items():
        out = out.withMetadata(c, {"format": fmt})
    return out


def publish_slots(spark: SparkSession, tables: Mapping[tuple[str, int], DataFrame], root: str) -> dict[tuple[str, int], str]:
    """Write tables to slots of one or more workbooks and switch to all of them at once; returns the paths."""
    written = {}
    for (workbook, slot), df in tables.items():
        path = f"{slot_path(root, workbook, slot)}/version={storage.new_version()}"
        df.write.mode("errorifexists").parquet(path)
        written[workbook, slot] = path
    catalogue.switch(spark, root, {f"{workbook}/{slot}": path for (workbook, slot), path in written.items()})
    return written


def publish(spark: SparkSession, tables: Mapping[int, DataFrame], root: str, workbook: str) -> dict[int, str]:
    """Write tables to slots of a workbook and switch to all of them at once; returns the paths."""
    written = publish_slots(spark, {(workbook, slot): df for slot, df in tables.items()}, root)
    return {slot: path for (_, slot), path in written.items()}


def read_slot(spark: SparkSession, root: str, workbook: str, slot: int) -> DataFrame | None:
    """The current table of a slot, or None if it was never published."""
    path = catalogue.current(spark, root).get(f"{workbook}/{slot}")
    return spark.read.parquet(path) if path else None


def clear(spark: SparkSession, root: str, workbook: str, slots) -> None:
    """Empty the chosen slots, keeping each table's columns."""
    for slot in slots:
        current = read_slot(spark, root, workbook, slot)
        if current is not None:
            publish(spark, {slot: current.limit(0)}, root, workbook)


def publish_cells(spark: SparkSession, cells: DataFrame, root: str) -> list[str]:
    """Publish cell-form tables (``workbook, sheet_no, row_no, col_no, cell_text``).

    All slots present in ``cells`` are written by one Spark job into one new
    version folder (``partitionBy`` on workbook and slot), so many workbooks
    publish in parallel and a large slot is written by many tasks."""
    staging = f"{root.rstrip('/')}/_versions/version={storage.new_version()}"
    (
        cells.select(*CELL_COLUMNS)
        .withColumnRenamed("sheet_no", "slot")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", 5_000_000)
        .partitionBy("workbook", "slot")
        .parquet(staging)
    )
    slots = [f"{book}/{slot}" for book in storage.list_dirs(spark, staging) for slot in storage.list_dirs(spark, f"{staging}/{book}")]
    catalogue.switch(spark, root, {f"cells/{slot}": f"{staging}/{slot}" for slot in slots})
    return [staging]


def read_cells(spark: SparkSession, root: str) -> DataFrame | None:
    """The current cells of every published slot; older versions are not opened."""
    paths = [path for name, path in catalogue.current(spark, root).items() if name.startswith("cells/")]
    if not paths:
        return None
    cells = spark.read.option("basePath", f"{root.rstrip('/')}/_versions").parquet(*paths)
    return cells.select(
        F.col("workbook").cast("string"), F.col("slot").cast("int").alias("sheet_no"), F.col("row_no").cast("int"),
        F.col("col_no").cast("int"), "cell_text",
    )


def _rendered(field) -> F.Column:
    fmt = field.metadata.get("format")
    c = F.col(f"`{field.name}`")
    if fmt in DATE_FORMATS:
        return format_date_text(c, fmt)
    if fmt:
        return format_number_text(c, fmt)
    return c.cast("string")


def render_formatted(df: DataFrame) -> DataFrame:
    """Every column as display text: columns carrying a ``format`` in their
    metadata are rendered with it, others are cast to text."""
    return df.select(*[_rendered(f).alias(f.name) for f in df.schema.fields])


def to_cells(df: DataFrame, workbook: str, slot: int, order_cols) -> DataFrame:
    """A typed table as published cells: row 0 holds the column names, data
    rows follow from row 1 in ``order_cols`` order, values rendered with their
    display formats. Empty values produce no cell."""
    fields = df.schema.fields
    header = df.sparkSession.createDataFrame(
        [(workbook, slot, 0, i, f.name) for i, f in enumerate(fields)],
        "workbook string, sheet_no int, row_no int, col_no int, cell_text string",
    )
    staged = df.select(
        *[_rendered(f).alias(f"__c{i}") for i, f in enumerate(fields)],
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_cols)],
    )
    numbered = row_numbers(staged, [f"__o{i}" for i in range(len(order_cols))], "row_no", start=1)
    cells = numbered.select(
        "row_no", F.posexplode(F.array(*[F.col(f"__c{i}") for i in range(len(fields))])).alias("col_no", "cell_text")
    ).where(F.col("cell_text").isNotNull() & (F.col("cell_text") != ""))
    body = cells.select(
        F.lit(workbook).alias("workbook"), F.lit(slot).alias("sheet_no"), F.col("row_no").cast("int"),
        F.col("col_no").cast("int"), "cell_text",
    )
    return header.unionByName(body)

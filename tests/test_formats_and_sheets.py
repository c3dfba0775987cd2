"""Display formats and the sheet-range reader on hand-built rows."""

import datetime as dt

from tallyline.functions import formats
from tallyline.sources import sheets


def test_number_percent_and_date_formats(spark):
    df = spark.createDataFrame([(1234.45, 0.1234, dt.date(2021, 3, 7)), (-1234.5, -0.005, None)], "n double, p double, d date")
    rows = df.select(
        formats.format_number_text("n", "0.0").alias("a"),
        formats.format_number_text("n", "$#,###").alias("b"),
        formats.format_number_text("p", "0.0%").alias("c"),
        formats.format_number_text("p", "#0.0%").alias("e"),
        formats.format_date_text("d", "dd-mmm").alias("f"),
        formats.format_date_text("d", "yyyy-mm-dd").alias("g"),
    ).collect()
    assert tuple(rows[0]) == ("1234.5", "$1,234", "12.3%", "12.3%", "07-Mar", "2021-03-07")
    assert tuple(rows[1]) == ("-1234.5", "-$1,235", "-0.5%", "-0.5%", None, None)


def test_sheet_range_names_missing_headers_and_fills_gaps(spark):
    # A made-up sheet: banner row, header row with column 3 missing, two data rows.
    cells = spark.createDataFrame(
        [
            ("o/a.xlsx", 1, "Data", 1, 1, "s", "General", "Banner"),
            ("o/a.xlsx", 1, "Data", 2, 2, "s", "General", "Value"),
            ("o/a.xlsx", 1, "Data", 3, 2, "n", "0.0", "1.5"),
            ("o/a.xlsx", 1, "Data", 3, 3, "n", "d-mmm-yy", "44197"),
            ("o/a.xlsx", 1, "Data", 4, 4, "s", "General", "outside the range"),
            ("o/b.xlsx", 1, "Other", 3, 2, "n", "General", "9"),
        ],
        "file_name string, sheet_no int, sheet_name string, row_no int, col_no int, cell_type string, "
        "number_format string, cell_value string",
    )
    out = sheets.read_sheet_range(cells, sheet="Data", skip=1, first_col=2, last_col=3)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        ("o/a.xlsx", 3, 2, "Value", "1.5", 1.5, None),
        ("o/a.xlsx", 3, 3, "Unnamed: 1", "44197", 44197.0, dt.date(2021, 1, 1)),
    ]

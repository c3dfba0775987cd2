"""Raw-file readers: write landed tables out as files, read them back, compare."""

import os
import tempfile

import pyarrow.parquet as pq
from tallyline.sources import files
from tests.oracle import canon_rows


def _tmp():
    return tempfile.mkdtemp(prefix="tallyline-files-test-")


def _rows(path):
    return pq.read_table(path).to_pylist()


def test_crosstab_files_round_trip(spark, small_root):
    out = _tmp()
    lines = _rows(os.path.join(small_root, "crosstab_lines.parquet"))
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append(r)
    for name, rows in by_file.items():
        path = os.path.join(out, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(r["line_text"] for r in sorted(rows, key=lambda r: r["line_no"])))
    back = files.read_crosstab_files(spark, os.path.join(out, "*", "*.csv"), strip_prefix=out + "/")
    assert canon_rows([tuple(r) for r in back.collect()]) == canon_rows(
        [(r["file_name"], r["line_no"], r["line_text"]) for r in lines]
    )


def test_typed_csv_binds_by_name(spark, small_root):
    out = os.path.join(_tmp(), "mobility")
    src = spark.read.parquet(os.path.join(small_root, "mobility_daily.parquet"))
    src.select(*reversed(src.columns)).write.option("header", True).csv(out)
    types = {f.name: f.dataType.simpleString() for f in src.schema.fields}
    back = files.read_typed_csv(spark, out, types)
    assert canon_rows([tuple(r) for r in back.collect()]) == canon_rows([tuple(r) for r in src.collect()])

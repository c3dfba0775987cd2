"""Windows in blocks equal plain windows, with one series spread over several tasks."""

import pytest
from pyspark.sql import functions as F

from tallyline.operators import series as S
from tallyline.operators.long_series import fill_in_blocks, in_blocks
from tests.oracle import canon_rows


@pytest.fixture(scope="module")
def frame(spark):
    value = F.when(F.col("id") % 7 < 5, (F.col("id") * 37 % 101).cast("double"))
    series = F.when(F.col("id") < 900, "long").when(F.col("id") < 940, "short")
    return spark.range(1000).select(series.alias("k"), (F.col("id") * 13 % 1009).alias("t"), value.alias("v"))


@pytest.mark.parametrize("block", [10, 64, 5000])
def test_bounded_frames(frame, block):
    operators = {
        11: lambda d, k, o: S.rolling_sum(d, ["v"], 12, k, o), 52: lambda d, k, o: S.diff(d, ["v"], 52, k, o),
        12: lambda d, k, o: S.pct_change(d, ["v"], 12, k, o, fill=False),
    }
    for before, operator in operators.items():
        got, want = in_blocks(frame, operator, before, ["k"], "t", block), operator(frame, ["k"], "t")
        assert canon_rows(map(tuple, got.collect())) == canon_rows(map(tuple, want.collect()))


def test_values_are_carried_over_blocks_without_any(frame):
    sparse = frame.withColumn("v", F.when(F.col("t") % 100 == 3, F.col("v")))
    want = sparse.withColumn("f", S.filled("v", ["k"], "t"))
    assert canon_rows(map(tuple, fill_in_blocks(sparse, "v", ["k"], "t", "f", 16).collect())) == canon_rows(map(tuple, want.collect()))
    assert in_blocks(sparse.where("k = 'long'"), lambda d, k, o: S.rolling_mean(d, ["v"], 7, k, o).withColumn("block", F.col(k[-1])), 6, ["k"], "t", 100).select("block").distinct().count() == 9

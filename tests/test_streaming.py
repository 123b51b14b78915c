"""The streaming cleaning equals the batch cleaning, also across a restart."""

from pyspark.sql import functions as F

from helpers import assert_same_rows
from tripmart.plans import inputs
from tripmart.plans.marts import daily_trips_by_color
from tripmart.streaming import cleaning as streams
from tripmart.sources.tables import read_green, read_yellow


def _arrive(spark, small, src, half):
    for name, df in (("green", read_green(spark, small)), ("yellow", read_yellow(spark, small))):
        h = F.pmod(F.xxhash64(*df.columns), F.lit(2))
        df.where(h == half).repartition(2).write.mode("append").parquet(f"{src}/{name}")


def test_stream_clean_restart(spark, small, scratch):
    src = f"{scratch}/src"
    for half in (0, 1):
        _arrive(spark, small, src, half)
        for q in streams.start_cleaning(
            spark, f"{src}/green", f"{src}/yellow", f"{scratch}/clean", f"{scratch}/rejects",
            f"{scratch}/ckpt", max_files_per_trigger=1,
        ):
            q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/clean").collect()
    assert_same_rows(got, inputs.clean_trips(spark, small).collect())
    assert spark.read.parquet(f"{scratch}/rejects").count() == inputs.rejected_trips(spark, small).count()


def test_stream_daily_counts_restart(spark, small, scratch):
    src = f"{scratch}/src"
    for half in (0, 1):
        _arrive(spark, small, src, half)
        routed = streams.routed_stream(spark, f"{src}/green", f"{src}/yellow", max_files_per_trigger=1)
        streams.start_aggregate(
            streams.daily_counts_stream(routed), f"{scratch}/result", f"{scratch}/ckpt"
        ).awaitTermination()
    got = spark.read.parquet(f"{scratch}/result").collect()
    assert_same_rows(got, daily_trips_by_color(spark, small).collect())

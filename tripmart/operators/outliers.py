"""Trips whose distance or total lies far outside the usual range of their pickup location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.config import checkpoint_dir
from tripmart.operators.dimensions import maybe_broadcast

MEASURES = {"distance": "Trip_distance", "total": "Total_amount"}


def usual_ranges(clean: DataFrame, spread: int = 3) -> DataFrame:
    """``(location, distance_low, distance_high, total_low, total_high)`` per pickup location.

    A range is the quartiles widened by ``spread`` times their distance, in
    exact decimals.  Equal values are counted first, so the quartiles of a busy
    location order its different values, not its trips.
    """
    amounts = [
        F.struct(F.lit(name).alias("measure"), F.col(c).cast("decimal(18,3)").alias("value")) for name, c in MEASURES.items()
    ]
    counted = (
        clean.select(F.col("PU_location_ID").alias("location"), F.explode(F.array(*amounts)).alias("m"))
        .where("m.value IS NOT NULL")
        .groupBy("location", "m.measure", "m.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    group = Window.partitionBy("location", "measure")
    placed = counted.withColumn("upto", F.sum("n").over(group.orderBy("value"))).withColumn("all", F.sum("n").over(group))
    quartiles = placed.groupBy("location", "measure").agg(
        F.min(F.when(4 * F.col("upto") >= F.col("all"), F.col("value"))).alias("q1"),
        F.min(F.when(4 * F.col("upto") >= 3 * F.col("all"), F.col("value"))).alias("q3"),
    )
    beyond = spread * (F.col("q3") - F.col("q1"))
    ranges = quartiles.withColumns({"low": F.col("q1") - beyond, "high": F.col("q3") + beyond})
    return ranges.groupBy("location").agg(
        *[F.max(F.when(F.col("measure") == name, F.col(end))).alias(f"{name}_{end}") for name in MEASURES for end in ("low", "high")]
    )


def fare_outliers(clean: DataFrame, spread: int = 3) -> DataFrame:
    """Clean trips with a distance or total outside :func:`usual_ranges`, and those ranges.

    Trips without a pickup location form a group of their own; a NULL value is
    never an outlier.
    """
    checkpoint_dir(clean.sparkSession)
    # One row per location, written once: it is counted before it is joined.
    ranges = maybe_broadcast(usual_ranges(clean, spread).checkpoint())
    joined = clean.join(ranges, clean["PU_location_ID"].eqNullSafe(ranges["location"]))
    outside = {}
    for name, c in MEASURES.items():
        value = F.col(c).cast("decimal(18,3)")
        outside[f"{name}_outlier"] = F.coalesce((value < F.col(f"{name}_low")) | (value > F.col(f"{name}_high")), F.lit(False))
    found = joined.withColumns(outside).where("distance_outlier OR total_outlier")
    ends = [F.col(f"{name}_{end}").cast("double").alias(f"{name}_{end}") for name in MEASURES for end in ("low", "high")]
    return found.select(
        "TaxiColor", "Date", "time_PU", "PU_location_ID", *MEASURES.values(), *ends, *outside
    )

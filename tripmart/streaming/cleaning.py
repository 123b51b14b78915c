"""Structured Streaming forms of the cleaning job and its aggregates.

Both feeds are read as file streams with their declared schemas and cleaned
by the same column rules as the batch job.  Sinks are restart-safe:

* the clean and quarantine (reject) sinks are Parquet file sinks, whose
  metadata log makes each micro-batch land exactly once;
* running aggregates keep their state in the checkpoint and publish the full
  current result per micro-batch with ``foreachBatch``, overwriting the
  result folder, so replaying a batch after a restart rewrites the same rows.

No watermark bounds lateness: rows dated weeks before their neighbours, and
stray years, are counted in their own group.  State holds one row per group
(days, months or feeds), which stays small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators import cleaning as ops
from tripmart.operators.dimensions import DATE_ATTRIBUTES, DATE_PRIORITY
from tripmart.schemas import CLEAN_COLUMNS, GREEN_SCHEMA, YELLOW_SCHEMA


def feed_streams(
    spark: SparkSession, green_path: str, yellow_path: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Both feeds as Parquet file streams with their declared schemas."""

    def stream(path, schema):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(path)

    return stream(green_path, GREEN_SCHEMA), stream(yellow_path, YELLOW_SCHEMA)


def routed_stream(spark: SparkSession, green_path: str, yellow_path: str, **kw) -> DataFrame:
    """Every arriving feed row with its clean columns, ``feed`` and ``status``."""
    green, yellow = feed_streams(spark, green_path, yellow_path, **kw)
    return ops.routed_trips(green, yellow)


def start_cleaning(
    spark: SparkSession, green_path: str, yellow_path: str, clean_sink: str, quarantine_sink: str,
    checkpoint: str, available_now: bool = True, **kw,
) -> list[StreamingQuery]:
    """Starts the clean and quarantine sinks; returns both queries."""
    routed = routed_stream(spark, green_path, yellow_path, **kw)
    queries = []
    for status, sink in ((ops.CLEAN, clean_sink), (ops.REJECTED, quarantine_sink)):
        writer = (
            routed.where(F.col("status") == status)
            .select(*CLEAN_COLUMNS)
            .writeStream.format("parquet")
            .option("path", sink)
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{status}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def _publish(result_path: str, finish: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, epoch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(result_path)

    return write


def start_aggregate(
    aggregated: DataFrame,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    finish: Callable[[DataFrame], DataFrame] = lambda result: result,
) -> StreamingQuery:
    """Maintains a streaming aggregate and publishes its full result per batch, passed through ``finish``."""
    writer = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(_publish(result_path, finish))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def cleaning_counts_stream(routed: DataFrame) -> DataFrame:
    """Running row accounting per feed."""
    return ops.cleaning_counts(routed)


def daily_counts_stream(routed: DataFrame) -> DataFrame:
    """Running trips and revenue per (date, colour) of clean dated trips."""
    clean = routed.where((F.col("status") == ops.CLEAN) & F.col("Date").isNotNull())
    return clean.groupBy(F.col("Date").alias("data"), F.col("TaxiColor").alias("taxi_color")).agg(
        F.count(F.lit(1)).alias("numero_corse"), F.sum("Total_amount").cast("double").alias("totale_importo")
    )


def date_counts_stream(routed: DataFrame) -> DataFrame:
    """Running trips per date with the date's representative calendar row.

    The representative is the smallest (colour, attributes) tuple seen for the
    date, the same choice the date dimension makes, kept as a running minimum.
    """
    clean = routed.where(F.col("status") == ops.CLEAN)
    attrs = [src for _, src in DATE_ATTRIBUTES]
    best = F.min(F.struct(*[F.col(c) for c in dict.fromkeys([*DATE_PRIORITY, *attrs])]))
    return clean.groupBy("Date").agg(F.count(F.lit(1)).alias("trips"), best.alias("best"))


def months_from_date_counts(date_counts: DataFrame) -> DataFrame:
    """Mart 1 from the running per-date state: trips per month name."""
    dated = date_counts.where(F.col("Date").isNotNull())
    return dated.groupBy(F.col("best.FiscalMonthName").alias("nome_mese")).agg(
        F.sum("trips").cast("long").alias("numero_corse")
    )

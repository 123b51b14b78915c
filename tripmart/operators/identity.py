"""Tell single trips apart: ids that last, and refunds paired with the charges they take back.

Trips have no id of their own, so they are known by their 32 values; equal trips
are numbered.  Only digests are shuffled to find which values repeat, and only
trips whose values do are numbered.  If these are too many to be told to every
task, all trips are shuffled, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.config import broadcast_row_limit, fresh_dir
from tripmart.functions.text import values_digest
from tripmart.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA

AMOUNTS = [
    "Fare_amount", "Extra", "MTA_tax", "Tip_amount", "Tolls_amount", "Improvement_surcharge", "Total_amount",
]


def content_digest(sign: Column | None = None) -> Column:
    """SHA-256 of a clean trip's values.  NULL differs from empty text, -0.0 doesn't from 0.0.

    With ``sign`` the amounts of money are multiplied by it first.
    """
    values = []
    for field in CLEAN_SCHEMA.fields:
        value = F.col(field.name)
        if field.dataType.typeName() == "double":
            value = (value * sign if sign is not None and field.name in AMOUNTS else value) + F.lit(0.0)
        values.append(value.alias(field.name))
    return values_digest(values)


def _stored(trips: DataFrame) -> DataFrame:
    """``trips`` written once to the session's shared folder, as the steps below read them several times."""
    path = fresh_dir(trips.sparkSession, "trip-digests")
    trips.write.parquet(path)
    return trips.sparkSession.read.schema(trips.schema).parquet(path)


def _numbered(trips: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``n`` of ``found``, NULL for digests that it lacks, and ``number``.

    Trips with an ``n`` are numbered from 1 among those that agree in ``keys``,
    whichever comes first.  Only they are shuffled while ``found`` is small.
    """
    found = _stored(found)
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(1)))
    if found.count() > broadcast_row_limit(trips.sparkSession):
        return trips.join(found.hint("merge"), "digest", "left").withColumn("number", number)
    joined = trips.join(F.broadcast(found), "digest", "left")
    return joined.where("n IS NULL").withColumn("number", F.lit(1)).unionByName(
        joined.where("n IS NOT NULL").withColumn("number", number)
    )


def with_durable_ids(clean: DataFrame, name: str = "id_durevole") -> DataFrame:
    """Adds an id that depends only on a trip's values and its number among equal trips."""
    trips = _stored(clean.select(*CLEAN_COLUMNS, content_digest().alias("digest")))
    repeated = trips.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1")
    id_text = F.concat_ws("-", F.lower(F.hex("digest")), "number")
    return _numbered(trips, repeated, ["digest"]).select(*CLEAN_COLUMNS, id_text.alias(name))


def with_settled_refunds(clean: DataFrame, name: str = "stornata") -> DataFrame:
    """Adds whether a trip is a refund with its charge, or a charge with its refund.

    A refund has a negative total.  Its charge has every amount exactly
    opposite and all other values equal.  Among equal trips the first n refunds
    and the first n charges make pairs, n being the smaller of their numbers.
    """
    refund = F.coalesce(F.col("Total_amount") < 0, F.lit(False))
    # A refund and its charge have the same digest once the refund's amounts are turned round.
    digest = content_digest(F.when(refund, -1.0).otherwise(1.0))
    trips = _stored(clean.select(*CLEAN_COLUMNS, refund.alias("refund"), digest.alias("digest")))
    sides = trips.groupBy("digest").agg(F.count_if("refund").alias("refunds"), F.count_if(~F.col("refund")).alias("charges"))
    pairs = sides.where("refunds > 0 AND charges > 0").select("digest", F.least("refunds", "charges").alias("n"))
    settled = F.coalesce(F.col("number") <= F.col("n"), F.lit(False))
    return _numbered(trips, pairs, ["digest", "refund"]).select(*CLEAN_COLUMNS, settled.alias(name))

"""From a mart figure back to its trips: a fact clustered for such searches, and the search itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import fresh_dir
from tripmart.operators.marts import star_trip_view
from tripmart.plans.star import star_of_feeds
from tripmart.plans.stored_star import star_through_arrow
from tripmart.schemas import FACT_NAME

# Pickup zone and day come first, as searches name them; the others split zones and days with very many trips.
CLUSTER_KEYS = ["fk_zona_pickup", "id_data", "id_tempo_pickup", "fk_zona_dropoff", "id_tempo_dropoff"]
# Parquet skips pages within a row group; its default of 20,000 rows is coarse for one zone and month.
ROWS_PER_PAGE = 4096
DRILL_COLUMNS = [
    "data", "pu_zone", "ora_pu", "minuto_pu", "taxi_color", "payment_type", "do_borough", "do_zone",
    "Trip_distance", "durata_viaggio_minuti", "Fare_amount", "Tip_amount", "Total_amount",
]


def write_clustered_fact(fact: DataFrame, path: str) -> None:
    """Writes a stored fact sorted by pickup zone and day over all files, so that a search can skip most of it."""
    ranged = fact.repartitionByRange(*CLUSTER_KEYS).sortWithinPartitions(*CLUSTER_KEYS)
    ranged.write.option("parquet.page.row.count.limit", str(ROWS_PER_PAGE)).parquet(path)


def narrowed_fact(star: dict[str, DataFrame], location: int, first: dt.date, last: dt.date) -> DataFrame:
    """The fact between the smallest and the largest key of the wanted days and pickup zones.

    It may hold other trips too, where keys of other members lie between.
    """
    fact = star[FACT_NAME]
    for members, key, fact_key in (
        (star["dim_data"].where(F.col("data").between(first, last)), "id_data", "id_data"),
        (star["dim_zona_pickup"].where(F.col("location_id") == location), "id_zona_pickup", "fk_zona_pickup"),
    ):
        low, high = members.agg(F.min(key), F.max(key)).first()
        fact = fact.where(F.lit(False) if low is None else F.col(fact_key).between(low, high))
    return fact


def trips_behind(star: dict[str, DataFrame], location: int, first: dt.date, last: dt.date) -> DataFrame:
    """The trips picked up at ``location`` from ``first`` to ``last``, with their dimensions' values.

    All spellings of the location's borough and zone count.  Trips whose pickup
    zone or date has no key aren't found.
    """
    view = star_trip_view({**star, FACT_NAME: narrowed_fact(star, location, first, last)})
    found = view.where((F.col("pu_location_id") == location) & F.col("data").between(first, last))
    return found.select(*DRILL_COLUMNS)


def drill_through_trips(
    spark: SparkSession,
    base: str,
    location: int = 132,
    first: dt.date = dt.date(2021, 6, 1),
    last: dt.date = dt.date(2021, 6, 30),
) -> DataFrame:
    """Stores the clustered star as Parquet and as Arrow files and fetches the same trips from both."""
    star = star_of_feeds(spark, base)
    path = fresh_dir(spark, "clustered-fact")
    write_clustered_fact(star[FACT_NAME], path)
    star[FACT_NAME] = spark.read.parquet(path)
    stores = {"parquet": star, "arrow": star_through_arrow(spark, star, fresh_dir(spark, "clustered-arrow"))}
    parquet, arrow = [
        trips_behind(tables, location, first, last).select(F.lit(name).alias("archivio"), *DRILL_COLUMNS)
        for name, tables in stores.items()
    ]
    return parquet.unionByName(arrow)

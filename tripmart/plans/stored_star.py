"""Jobs around the stored star: the load from CSV files, and marts over both of its file formats."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import fresh_dir, job_dir
from tripmart.operators import cleaning as ops
from tripmart.operators.dimensions import normalize_star_types
from tripmart.operators.marts import INNER_MARTS, VIEW_MEASURES, mart_fact_columns, mart_from_star, star_trip_view
from tripmart.plans.cleaning import write_cleaned
from tripmart.plans.star import build_star, star_of_feeds
from tripmart.schemas import FACT_NAME
from tripmart.sources.arrow_ipc import read_arrow_ipc, write_arrow_ipc
from tripmart.sources.csv import read_clean_csv, read_green_csv, read_yellow_csv

TRIP_COLUMNS = [
    "data", "nome_mese", "pu_location_id", "pu_borough", "pu_zone", "do_location_id", "do_borough", "do_zone",
    "ora_pu", "minuto_pu", "fascia_pu", "ora_do", "minuto_do", "fascia_do", "taxi_color", "trip_type",
    "payment_type", "vendor_code", *VIEW_MEASURES,
]


def star_from_csv(spark: SparkSession, green_csv: str, yellow_csv: str, out_dir: str | None = None) -> DataFrame:
    """Loads the warehouse from CSV feeds; returns the fact with its dimensions' values.

    Writes the clean and rejected trips as CSV and builds the star from the
    clean file as read back, so amounts and minutes carry its rounding.  All
    outputs are replaced on rerun; row counts go to the log.
    """
    out = (out_dir or job_dir(spark, "csv-load")).rstrip("/")
    routed = ops.routed_trips(read_green_csv(spark, green_csv), read_yellow_csv(spark, yellow_csv))
    files = write_cleaned(spark, routed, f"{out}/cleaning")
    star = build_star(spark, read_clean_csv(spark, files.clean_csv), f"{out}/star")
    return star_trip_view(star).select(*TRIP_COLUMNS)


def star_through_arrow(spark: SparkSession, star: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Stores every table of ``star`` as Arrow IPC files under ``path`` and loads them from there."""
    for name, table in star.items():
        write_arrow_ipc(table, f"{path}/{name}")
    return normalize_star_types({name: read_arrow_ipc(spark, f"{path}/{name}") for name in star})


# The label columns of a mart, by their name in its inner form.
LABELS = {"nome_mese": "string", "taxi_color": "string", "payment_type": "int", "zone": "string", "borough": "string"}


def _answers(mart: DataFrame, name: str, form: str) -> DataFrame:
    """A mart's rows with all labels and with its count and mean in the columns of ``form``."""
    mart = mart.withColumnRenamed("FiscalMonthName", "nome_mese").withColumnRenamed("len", "numero_corse")
    mean = next((c for c in mart.columns if c.startswith(("avg_", "media_"))), None)
    values = {"trips": ("numero_corse" if "numero_corse" in mart.columns else None, "long"), "mean": (mean, "double")}
    labels = [(F.col(c) if c in mart.columns else F.lit(None)).cast(t).alias(c) for c, t in LABELS.items()]
    filled = [
        (F.col(column) if column and side == form else F.lit(None)).cast(dtype).alias(f"{value}_{side}")
        for value, (column, dtype) in values.items()
        for side in ("inner", "left")
    ]
    return mart.select(F.lit(name).alias("mart"), *labels, *filled)


def arrow_fact(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The named columns of the fact that :func:`star_through_arrow` stored under ``path``."""
    return normalize_star_types({FACT_NAME: read_arrow_ipc(spark, f"{path}/{FACT_NAME}", columns=columns)})[FACT_NAME]


def compare_marts(
    inner_star: dict[str, DataFrame],
    left_star: dict[str, DataFrame],
    left_fact: Callable[[list[str]], DataFrame] | None = None,
) -> DataFrame:
    """The six inner marts of one star beside the left marts of another, one row per mart and group.

    A group that one side lacks has NULL in that side's columns.  ``left_fact``
    loads only the given columns of the left star's fact, for stores from which
    Spark itself would read all of them for every mart.
    """
    rows = None
    for name in INNER_MARTS:
        for star, mart, form in ((inner_star, name, "inner"), (left_star, f"{name}_left", "left")):
            if form == "left" and left_fact:
                star = {**star, FACT_NAME: left_fact(mart_fact_columns(mart))}
            part = _answers(mart_from_star(star, mart), name, form)
            rows = part if rows is None else rows.unionByName(part)
    # Each side has a group once, so the maximum is its value; grouping matches NULL labels.
    values = ["trips_inner", "trips_left", "mean_inner", "mean_left"]
    return rows.groupBy("mart", *LABELS).agg(*[F.max(v).alias(v) for v in values])


def compare_engine_marts(spark: SparkSession, base: str) -> DataFrame:
    """Builds the star, stores it as Parquet and as Arrow files and compares the marts over both."""
    star = star_of_feeds(spark, base)
    path = fresh_dir(spark, "star-arrow")
    loaded = star_through_arrow(spark, star, path)
    return compare_marts(star, loaded, lambda columns: arrow_fact(spark, path, columns))

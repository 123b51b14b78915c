"""Star schema: dimension members, surrogate keys, key lookups and the fact.

Dimensions hold the distinct natural keys of clean trips, found with a
distributed ``distinct``.  Keys are dense ranks by natural key, which makes
them deterministic for a given input.  Dimensions over closed domains
(calendar days, clock minutes, codes) are ranked in one task; the zone
dimensions, whose free-text spellings can grow with the data, are ranked
with a distributed range-partitioned numbering.

The fact resolves each key by a left equi-join on the natural columns with
plain ``=``, so a NULL natural value never matches.  A dimension is broadcast
only when its row count, checked at run time, is under the configured limit;
a larger one is joined with a shuffle instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.config import broadcast_row_limit, checkpoint_dir
from tripmart.functions.clock import absolute_minutes, clock_hour, clock_minute, day_part
from tripmart.functions.text import code_int
from tripmart.schemas import FACT_COLUMNS


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension: its table name, key column and natural columns.

    ``trip_columns`` gives, for each natural column, the expression that
    computes it from a clean trip row.
    """

    name: str
    key: str
    fact_key: str
    natural: tuple[str, ...]
    drop_incomplete: bool = False
    # True when the members can grow with the data (free-text spellings), so
    # keys must be ranked without gathering the members in one task.
    open_domain: bool = False

    def trip_columns(self) -> dict[str, Column]:
        return _TRIP_NATURAL[self.name]()


def _time_cols(text_col: str, h: str, m: str, part: str) -> dict[str, Column]:
    hour = clock_hour(F.col(text_col))
    return {h: hour, m: clock_minute(F.col(text_col)), part: day_part(hour)}


_TRIP_NATURAL = {
    "dim_zona_pickup": lambda: {
        "location_id": code_int(F.col("PU_location_ID")),
        "borough": F.col("PU_borough"),
        "zone": F.col("PU_zone"),
    },
    "dim_zona_dropoff": lambda: {
        "location_id": code_int(F.col("DO_location_ID")),
        "borough": F.col("DO_borough"),
        "zone": F.col("DO_zone"),
    },
    "dim_tempo_pickup": lambda: _time_cols("time_PU", "ora_pu", "minuto_pu", "fascia_pu"),
    "dim_tempo_dropoff": lambda: _time_cols("time_DO", "ora_do", "minuto_do", "fascia_do"),
    "dim_taxi": lambda: {
        "taxi_color": F.col("TaxiColor"),
        "trip_type": code_int(F.col("Trip_type")),
    },
    "dim_pagamento": lambda: {"payment_type": code_int(F.col("Payment_type"))},
    "dim_fornitore": lambda: {"vendor_code": F.col("VendorID").cast("int")},
    "dim_data": lambda: {"data": F.col("Date")},
}

DATE_DIM = DimensionSpec("dim_data", "id_data", "id_data", ("data",))
ZONE_PICKUP_DIM = DimensionSpec(
    "dim_zona_pickup", "id_zona_pickup", "fk_zona_pickup", ("location_id", "borough", "zone"), True, True
)
ZONE_DROPOFF_DIM = DimensionSpec(
    "dim_zona_dropoff", "id_zona_dropoff", "fk_zona_dropoff", ("location_id", "borough", "zone"), True, True
)
TIME_PICKUP_DIM = DimensionSpec(
    "dim_tempo_pickup", "id_tempo_pickup", "id_tempo_pickup", ("ora_pu", "minuto_pu", "fascia_pu")
)
TIME_DROPOFF_DIM = DimensionSpec(
    "dim_tempo_dropoff", "id_tempo_dropoff", "id_tempo_dropoff", ("ora_do", "minuto_do", "fascia_do")
)
TAXI_DIM = DimensionSpec("dim_taxi", "id_taxi", "id_taxi", ("taxi_color", "trip_type"))
PAYMENT_DIM = DimensionSpec("dim_pagamento", "id_pagamento", "id_pagamento", ("payment_type",))
VENDOR_DIM = DimensionSpec("dim_fornitore", "id_fornitore", "id_fornitore", ("vendor_code",))

DIMENSIONS: tuple[DimensionSpec, ...] = (
    DATE_DIM,
    ZONE_PICKUP_DIM,
    ZONE_DROPOFF_DIM,
    TIME_PICKUP_DIM,
    TIME_DROPOFF_DIM,
    TAXI_DIM,
    PAYMENT_DIM,
    VENDOR_DIM,
)
DIMENSIONS_BY_NAME = {d.name: d for d in DIMENSIONS}

# Date dimension attributes and the clean-trip column each one comes from.
DATE_ATTRIBUTES = [
    ("giorno_mese", "DayOfMonthNumber"),
    ("giorno_settimana", "DayOfWeek"),
    ("nome_giorno", "DayName"),
    ("mese", "FiscalMonthNumber"),
    ("nome_mese", "FiscalMonthName"),
    ("trimestre", "FiscalQuarter"),
    ("anno", "FiscalYear"),
]
# Order deciding which trip supplies a date's attributes: colour first (so a
# green trip wins), then the attributes themselves, NULLs first.
DATE_PRIORITY = [
    "TaxiColor",
    "DayOfMonthNumber",
    "DayOfWeek",
    "DayName",
    "FiscalMonthNumber",
    "FiscalMonthName",
    "FiscalQuarter",
    "FiscalYear",
]


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct tuples of ``cols`` (all columns when omitted)."""
    return (df.select(*cols) if cols else df).dropDuplicates()


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drops rows with a NULL in any of ``cols``."""
    return df.dropna(how="any", subset=cols)


def first_per_key(df: DataFrame, key: str, priority: list[str], attrs: list[str]) -> DataFrame:
    """One deterministic row of ``attrs`` per ``key``: the smallest by ``priority``.

    Rows are deduplicated on (key, priority, attrs) first, so the struct
    minimum runs over a few rows per key rather than over every trip.
    """
    cols = list(dict.fromkeys([key, *priority, *attrs]))
    small = df.select(*cols).dropDuplicates()
    best = F.min(F.struct(*[F.col(c) for c in dict.fromkeys([*priority, *attrs])])).alias("_best")
    return small.groupBy(key).agg(best).select(key, *[F.col(f"_best.{a}").alias(a) for a in attrs])


def date_members(clean: DataFrame) -> DataFrame:
    """Date dimension members without keys: one row per Date, NULL included."""
    picked = first_per_key(clean, "Date", DATE_PRIORITY, [src for _, src in DATE_ATTRIBUTES])
    return picked.select(
        F.col("Date").alias("data"), *[F.col(src).alias(dst) for dst, src in DATE_ATTRIBUTES]
    )


def dimension_members(clean: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct natural-key members of one dimension, without keys."""
    if spec.name == DATE_DIM.name:
        return date_members(clean)
    cols = spec.trip_columns()
    members = clean.select(*[e.alias(n) for n, e in cols.items()])
    if spec.drop_incomplete:
        members = drop_incomplete(members, list(spec.natural))
    return members.dropDuplicates()


def add_surrogate_key(members: DataFrame, natural: list[str], key: str, distributed: bool = True) -> DataFrame:
    """Dense 0-based long key ranked by the natural key, NULLs first.

    With ``distributed=False`` the rank is one window over all members in one
    task, which suits closed domains (calendar days, clock minutes, codes).
    Otherwise the ranking is distributed, so no member count has to fit one task: the
    members are range-partitioned by the natural key, numbered within each
    range, and shifted by the number of members in all earlier ranges.  The
    offsets table has one row per range and is broadcast.  Ranges are ordered,
    so the key is each member's position in natural-key order whatever the
    range bounds are.
    """
    order = [F.col(c).asc_nulls_first() for c in natural]
    if not distributed:
        return members.withColumn(key, (F.row_number().over(Window.orderBy(*order)) - 1).cast("long"))
    checkpoint_dir(members.sparkSession)
    # Range bounds come from a sample, so the ranges are written once: the numbering and the
    # counts below must see the same ones.
    ranged = members.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    sizes = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = local.join(F.broadcast(offsets), "_range")
    return keyed.withColumn(key, (F.col("_offset") + F.col("_pos") - 1).cast("long")).drop(
        "_range", "_pos", "_offset"
    )


def build_dimension(clean: DataFrame, spec: DimensionSpec) -> DataFrame:
    """A dimension table: members and their surrogate key."""
    return add_surrogate_key(
        dimension_members(clean, spec), list(spec.natural), spec.key, distributed=spec.open_domain
    )


def maybe_broadcast(dim: DataFrame, row_count: int | None = None) -> DataFrame:
    """Broadcast hint when the dimension's checked row count is under the limit."""
    spark = dim.sparkSession
    n = dim.count() if row_count is None else row_count
    return F.broadcast(dim) if n <= broadcast_row_limit(spark) else dim


def lookup_key(
    trips: DataFrame,
    dim: DataFrame,
    on: dict[str, str],
    key: str,
    alias: str | None = None,
    row_count: int | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Left join fetching ``dim[key]`` for each trip; unmatched trips get NULL.

    ``on`` maps trip columns to dimension columns.  Equality is plain ``=``
    unless ``null_safe`` is set.  The dimension side is deduplicated by
    construction (one row per natural key), so the row count is preserved.
    """
    out_name = alias or key
    d = dim.select(*[F.col(c).alias(f"_lk_{c}") for c in on.values()], F.col(key).alias(out_name))
    d = maybe_broadcast(d, row_count)
    conds = []
    for t_col, d_col in on.items():
        a, b = trips[t_col], d[f"_lk_{d_col}"]
        conds.append(a.eqNullSafe(b) if null_safe else a == b)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = trips.join(d, cond, "left")
    return joined.drop(*[f"_lk_{c}" for c in on.values()])


def add_row_id(df: DataFrame, name: str) -> DataFrame:
    """Adds a unique 64-bit id per row (unique within one evaluation of ``df``)."""
    return df.withColumn(name, F.monotonically_increasing_id())


# Alternate column names some star copies use, mapped to the canonical ones.
STAR_ALTERNATE_NAMES = {
    "id_zona_pickup": "fk_zona_pickup",
    "id_zona_dropoff": "fk_zona_dropoff",
    "FiscalMonthName": "nome_mese",
}


def normalize_star_types(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Casts keys to long, measures to double and labels to string before joining.

    Alternate names of the fact's zone keys and of the month name attribute
    are renamed to the canonical ones, so stars loaded from other formats
    (for example Arrow IPC files) join like the stored Parquet star.
    """
    keys = {s.key for s in DIMENSIONS} | {s.fact_key for s in DIMENSIONS} | {"id_corsa", "id_originale"}
    out = {}
    for name, df in star.items():
        cols = []
        for f in df.schema.fields:
            target = STAR_ALTERNATE_NAMES.get(f.name, f.name)
            if name != "fatt_corsa_taxi" and f.name.startswith("id_zona"):
                target = f.name
            c = F.col(f"`{f.name}`")
            if target in keys:
                c = c.cast("long")
            elif f.dataType.typeName() in ("double", "float", "decimal"):
                c = c.cast("double")
            elif f.dataType.typeName() == "string":
                c = c.cast("string")
            cols.append(c.alias(target))
        out[name] = df.select(*cols)
    return out


lookup_composite_key = lookup_key


def trip_natural_keys(clean: DataFrame) -> DataFrame:
    """Clean trips with a row id and the natural columns of every dimension.

    Natural columns are prefixed with the dimension name to keep them apart.
    """
    cols = {}
    for spec in DIMENSIONS:
        for n, e in spec.trip_columns().items():
            cols[f"{spec.name}__{n}"] = e
    return add_row_id(clean, "id_originale").withColumns(cols)


def build_fact(
    clean: DataFrame, dims: dict[str, DataFrame], dim_rows: dict[str, int] | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """The trip fact: one row per clean trip with eight resolved keys.

    ``dims`` are the dimension tables as stored; keys are looked up in them,
    never recomputed.  Broadcast lookups keep the fact rows where they are:
    the fact is built without shuffling trips.  ``carry`` names further columns
    of ``clean`` to keep.
    """
    trips = trip_natural_keys(clean)
    for spec in DIMENSIONS:
        on = {f"{spec.name}__{n}": n for n in spec.natural}
        rows = (dim_rows or {}).get(spec.name)
        trips = lookup_key(trips, dims[spec.name], on, spec.key, alias=spec.fact_key, row_count=rows)
    return project_fact(add_row_id(trips, "id_corsa"), carry)


def project_fact(joined: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Keeps the two ids, the eight keys and the eleven measures of the fact.

    Minutes are stored as their absolute value; seconds keep their sign.
    """
    measures = {
        "Passenger_count": F.col("Passenger_count"),
        "Trip_distance": F.col("Trip_distance"),
        "durata_viaggio_secondi": F.col("durata_viaggio_secondi"),
        "durata_viaggio_minuti": absolute_minutes(F.col("durata_viaggio_minuti")),
        "Fare_amount": F.col("Fare_amount"),
        "Tip_amount": F.col("Tip_amount"),
        "Tolls_amount": F.col("Tolls_amount"),
        "Extra": F.col("Extra"),
        "MTA_tax": F.col("MTA_tax"),
        "Improvement_surcharge": F.col("Improvement_surcharge"),
        "Total_amount": F.col("Total_amount"),
    }
    keyed = joined.select(
        F.col("id_corsa"),
        F.col("id_originale"),
        *[F.col(s.fact_key) for s in DIMENSIONS],
        *[e.alias(n) for n, e in measures.items()],
        *carry,
    )
    return keyed.select(*FACT_COLUMNS, *carry)

"""Data marts over the trip star.

Marts are written against a *trip view*: one row per fact trip carrying the
dimension attributes as they resolve through the star.  An attribute is NULL
when the trip's key does not resolve, so an inner-join mart filters on the
dimension's natural key being present and a left-join mart keeps the NULL
group.  The view is produced either

* from a stored star (:func:`star_trip_view`): the fact left-joined to the
  dimensions it needs, each broadcast behind a row-count check; or
* straight from clean trips (:func:`clean_trip_view`): the natural keys are
  already on the trip, and only the date attributes, which the date
  dimension picks from one representative trip per day, are joined in.

Either way a mart is one narrow stage of hash probes into small broadcast
tables followed by a partial/final hash aggregation: only pre-aggregated
groups cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import clock_hour, clock_minute, day_part
from tripmart.functions.text import code_int
from tripmart.operators.dimensions import (
    DATE_ATTRIBUTES,
    DIMENSIONS_BY_NAME,
    date_members,
    maybe_broadcast,
)

DATE_VIEW_COLUMNS = ["data"] + [dst for dst, _ in DATE_ATTRIBUTES]

# Columns of the trip view and the measures every view carries.
VIEW_MEASURES = [
    "Passenger_count",
    "Trip_distance",
    "durata_viaggio_secondi",
    "durata_viaggio_minuti",
    "Fare_amount",
    "Tip_amount",
    "Tolls_amount",
    "Extra",
    "MTA_tax",
    "Improvement_surcharge",
    "Total_amount",
]

# Which view columns come from which dimension, in dimension column names.
_VIEW_FROM_DIM = {
    "dim_data": {c: c for c in DATE_VIEW_COLUMNS},
    "dim_zona_pickup": {"pu_location_id": "location_id", "pu_borough": "borough", "pu_zone": "zone"},
    "dim_zona_dropoff": {"do_location_id": "location_id", "do_borough": "borough", "do_zone": "zone"},
    "dim_tempo_pickup": {"ora_pu": "ora_pu", "minuto_pu": "minuto_pu", "fascia_pu": "fascia_pu"},
    "dim_tempo_dropoff": {"ora_do": "ora_do", "minuto_do": "minuto_do", "fascia_do": "fascia_do"},
    "dim_taxi": {"taxi_color": "taxi_color", "trip_type": "trip_type"},
    "dim_pagamento": {"payment_type": "payment_type"},
    "dim_fornitore": {"vendor_code": "vendor_code"},
}


def _all_present(cols: list[Column]) -> Column:
    cond = cols[0].isNotNull()
    for c in cols[1:]:
        cond = cond & c.isNotNull()
    return cond


def clean_trip_view(clean: DataFrame, dates: DataFrame | None = None, with_dates: bool = True) -> DataFrame:
    """Trip view computed from clean trips, equal to the view of their star.

    ``dates`` are the date dimension members (``data`` and attributes); they
    are derived from ``clean`` when not given.  Pass ``with_dates=False`` for
    marts that use no date attribute, which then need no join at all.
    """
    c = F.col
    pu = [code_int(c("PU_location_ID")), c("PU_borough"), c("PU_zone")]
    do = [code_int(c("DO_location_ID")), c("DO_borough"), c("DO_zone")]
    taxi = [c("TaxiColor"), code_int(c("Trip_type"))]
    pu_ok, do_ok, taxi_ok = _all_present(pu), _all_present(do), _all_present(taxi)
    h_pu, h_do = clock_hour(c("time_PU")), clock_hour(c("time_DO"))
    cols = {
        "Date": c("Date"),
        "TaxiColor": c("TaxiColor"),
        "pu_location_id": F.when(pu_ok, pu[0]),
        "pu_borough": F.when(pu_ok, pu[1]),
        "pu_zone": F.when(pu_ok, pu[2]),
        "do_location_id": F.when(do_ok, do[0]),
        "do_borough": F.when(do_ok, do[1]),
        "do_zone": F.when(do_ok, do[2]),
        "ora_pu": h_pu,
        "minuto_pu": clock_minute(c("time_PU")),
        "fascia_pu": day_part(h_pu),
        "ora_do": h_do,
        "minuto_do": clock_minute(c("time_DO")),
        "fascia_do": day_part(h_do),
        "taxi_color": F.when(taxi_ok, taxi[0]),
        "trip_type": F.when(taxi_ok, taxi[1]),
        "payment_type": code_int(c("Payment_type")),
        "vendor_code": c("VendorID").cast("int"),
    }
    for m in VIEW_MEASURES:
        cols[m] = F.abs(c(m)) if m == "durata_viaggio_minuti" else c(m)
    view = clean.select(*[e.alias(n) for n, e in cols.items()])
    if not with_dates:
        return view.withColumn("data", F.col("Date"))
    if dates is None:
        dates = date_members(clean)
    dates = dates.select(*DATE_VIEW_COLUMNS)
    d = maybe_broadcast(dates.select(*[F.col(x).alias(f"_d_{x}") for x in DATE_VIEW_COLUMNS]))
    joined = view.join(d, view["Date"] == d["_d_data"], "left")
    return joined.select(
        *[F.col(n) for n in cols], *[F.col(f"_d_{x}").alias(x) for x in DATE_VIEW_COLUMNS]
    )


def join_dim(
    fact: DataFrame, star: dict[str, DataFrame], name: str, how: str = "left", row_count: int | None = None
) -> DataFrame:
    """Joins one dimension to the fact on its key, adding its view columns.

    ``how="inner"`` drops facts whose key is NULL or unmatched; ``"left"``
    keeps them with NULL attributes.  The dimension is broadcast behind a
    row-count check (``row_count`` when already known, else counted).
    """
    spec = DIMENSIONS_BY_NAME[name]
    mapping = _VIEW_FROM_DIM[name]
    d = star[name].select(
        F.col(spec.key).alias(f"_k_{name}"), *[F.col(src).alias(dst) for dst, src in mapping.items()]
    )
    d = maybe_broadcast(d, row_count)
    return fact.join(d, fact[spec.fact_key] == d[f"_k_{name}"], how).drop(f"_k_{name}")


def join_dim_inner(fact: DataFrame, star: dict[str, DataFrame], name: str) -> DataFrame:
    """Fact to one dimension, dropping facts whose key does not resolve."""
    return join_dim(fact, star, name, "inner")


def join_dim_left(fact: DataFrame, star: dict[str, DataFrame], name: str) -> DataFrame:
    """Fact to one dimension, keeping unresolved facts with NULL attributes."""
    return join_dim(fact, star, name, "left")


def star_join_inner(star: dict[str, DataFrame], dims: list[str]) -> DataFrame:
    """The fact inner-joined to several dimensions."""
    return star_trip_view(star, dims, how="inner")


def star_join_left(star: dict[str, DataFrame], dims: list[str]) -> DataFrame:
    """The fact left-joined to several dimensions."""
    return star_trip_view(star, dims, how="left")


def star_trip_view(
    star: dict[str, DataFrame],
    dims: list[str] | None = None,
    how: str = "left",
    row_counts: dict[str, int] | None = None,
) -> DataFrame:
    """Trip view of a stored star: the fact joined to the named dimensions.

    Only the requested dimensions are joined, so a mart reads what it uses.
    With ``how="inner"`` this is the inner star join of the SQL marts; with
    ``"left"`` the left star join that keeps unresolved trips.
    """
    view = star["fatt_corsa_taxi"]
    for name in dims or list(_VIEW_FROM_DIM):
        view = join_dim(view, star, name, how, (row_counts or {}).get(name))
    return view


def count_by(df: DataFrame, keys: list, alias: str = "numero_corse") -> DataFrame:
    """Rows per group; NULL keys form a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def mean_by(df: DataFrame, keys: list, measure: str, alias: str) -> DataFrame:
    """Mean of ``measure`` per group, NULL measures ignored."""
    return df.groupBy(*keys).agg(F.avg(measure).cast("double").alias(alias))


def aggregate_by(df: DataFrame, keys: list, measures: dict[str, tuple[str, str | None]]) -> DataFrame:
    """Several aggregates per group in one pass.

    ``measures`` maps output names to (function, column): ``("count", None)``,
    ``("avg", col)``, ``("sum", col)``, ``("min", col)`` or ``("max", col)``.
    """
    funcs = {"avg": F.avg, "sum": F.sum, "min": F.min, "max": F.max}
    aggs = []
    for out, (fn, col) in measures.items():
        if fn == "count":
            aggs.append(F.count(F.lit(1) if col is None else F.col(col)).alias(out))
        else:
            aggs.append(funcs[fn](F.col(col)).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def sort_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending global sort, NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def _avg(col: str, alias: str) -> Column:
    return F.avg(F.col(col)).cast("double").alias(alias)


def _count(alias: str) -> Column:
    return F.count(F.lit(1)).alias(alias)


# --- Inner-join marts -------------------------------------------------------


def trips_by_month(view: DataFrame) -> DataFrame:
    """Trips per month name; months of different years share a row."""
    return view.where(F.col("data").isNotNull()).groupBy("nome_mese").agg(_count("numero_corse"))


def avg_total_by_pickup_zone(view: DataFrame) -> DataFrame:
    """Mean trip total per pickup zone name (equal names merge)."""
    return (
        view.where(F.col("pu_location_id").isNotNull())
        .groupBy(F.col("pu_zone").alias("zone"))
        .agg(_avg("Total_amount", "media_importo"))
    )


def avg_duration_by_color(view: DataFrame) -> DataFrame:
    """Mean absolute trip minutes per taxi colour."""
    return (
        view.where(F.col("taxi_color").isNotNull())
        .groupBy("taxi_color")
        .agg(_avg("durata_viaggio_minuti", "media_durata"))
    )


def avg_tip_by_payment(view: DataFrame) -> DataFrame:
    """Mean tip per payment code."""
    return (
        view.where(F.col("payment_type").isNotNull())
        .groupBy("payment_type")
        .agg(_avg("Tip_amount", "media_mancia"))
    )


def trips_by_dropoff_borough(view: DataFrame) -> DataFrame:
    """Trips per drop-off borough text."""
    return (
        view.where(F.col("do_location_id").isNotNull())
        .groupBy(F.col("do_borough").alias("borough"))
        .agg(_count("numero_corse"))
    )


def positive_duration(view: DataFrame) -> DataFrame:
    """Trips whose (absolute) minutes are above zero."""
    return view.where(F.col("durata_viaggio_minuti") > 0)


def trip_summary(view: DataFrame) -> DataFrame:
    """Count and mean total by month name, colour, payment code and pickup zone."""
    resolved = _all_present(
        [F.col("data"), F.col("taxi_color"), F.col("payment_type"), F.col("pu_location_id")]
    )
    return (
        positive_duration(view)
        .where(resolved)
        .groupBy("nome_mese", "taxi_color", "payment_type", F.col("pu_zone").alias("zone"))
        .agg(_count("numero_corse"), _avg("Total_amount", "avg_importo"))
        .orderBy(F.col("nome_mese").asc_nulls_first())
    )


# --- Left-join marts ----------------------------------------------------------


def trips_by_month_left(view: DataFrame) -> DataFrame:
    return (
        positive_duration(view)
        .groupBy(F.col("nome_mese").alias("FiscalMonthName"))
        .agg(_count("len"))
        .orderBy(F.col("FiscalMonthName").asc_nulls_first())
    )


def avg_total_by_pickup_zone_left(view: DataFrame) -> DataFrame:
    return (
        positive_duration(view)
        .groupBy(F.col("pu_zone").alias("zone"))
        .agg(_avg("Total_amount", "avg_total"))
        .orderBy(F.col("zone").asc_nulls_first())
    )


def avg_duration_by_color_left(view: DataFrame) -> DataFrame:
    return (
        positive_duration(view)
        .groupBy("taxi_color")
        .agg(_avg("durata_viaggio_minuti", "avg_duration"))
        .orderBy(F.col("taxi_color").asc_nulls_first())
    )


def avg_tip_by_payment_left(view: DataFrame) -> DataFrame:
    return (
        positive_duration(view)
        .groupBy(F.col("payment_type").cast("long").alias("payment_type"))
        .agg(_avg("Tip_amount", "avg_tip"))
        .orderBy(F.col("payment_type").asc_nulls_first())
    )


def trips_by_dropoff_borough_left(view: DataFrame) -> DataFrame:
    return (
        positive_duration(view)
        .groupBy(F.col("do_borough").alias("borough"))
        .agg(_count("len"))
        .orderBy(F.col("borough").asc_nulls_first())
    )


def trip_summary_left(view: DataFrame) -> DataFrame:
    return (
        positive_duration(view)
        .groupBy(
            "nome_mese",
            "taxi_color",
            F.col("payment_type").cast("string").alias("payment_type"),
            F.col("pu_zone").alias("zone"),
        )
        .agg(_avg("Total_amount", "avg_importo"), _count("numero_corse"))
        .orderBy(F.col("nome_mese").asc_nulls_first())
    )


INNER_MARTS = {
    "trips_by_month": (trips_by_month, ["dim_data"]),
    "avg_total_by_pickup_zone": (avg_total_by_pickup_zone, ["dim_zona_pickup"]),
    "avg_duration_by_color": (avg_duration_by_color, ["dim_taxi"]),
    "avg_tip_by_payment": (avg_tip_by_payment, ["dim_pagamento"]),
    "trips_by_dropoff_borough": (trips_by_dropoff_borough, ["dim_zona_dropoff"]),
    "trip_summary": (trip_summary, ["dim_data", "dim_taxi", "dim_pagamento", "dim_zona_pickup"]),
}

LEFT_MARTS = {
    "trips_by_month_left": (trips_by_month_left, ["dim_data"]),
    "avg_total_by_pickup_zone_left": (avg_total_by_pickup_zone_left, ["dim_zona_pickup"]),
    "avg_duration_by_color_left": (avg_duration_by_color_left, ["dim_taxi"]),
    "avg_tip_by_payment_left": (avg_tip_by_payment_left, ["dim_pagamento"]),
    "trips_by_dropoff_borough_left": (trips_by_dropoff_borough_left, ["dim_zona_dropoff"]),
    "trip_summary_left": (trip_summary_left, ["dim_data", "dim_taxi", "dim_pagamento", "dim_zona_pickup"]),
}


# The fact's measures that the marts above use.
MART_MEASURES = ["durata_viaggio_minuti", "Tip_amount", "Total_amount"]


def mart_fact_columns(name: str) -> list[str]:
    """The fact columns that a named mart needs: the keys of its dimensions and the marts' measures."""
    _, dims = (INNER_MARTS | LEFT_MARTS)[name]
    return [DIMENSIONS_BY_NAME[d].fact_key for d in dims] + MART_MEASURES


def mart_from_star(star: dict[str, DataFrame], name: str, row_counts: dict[str, int] | None = None) -> DataFrame:
    """Runs a named mart over a stored star, joining only the dimensions it reads.

    ``row_counts`` (table name to rows), when known from the build, spares the
    size checks of the dimensions their count jobs.
    """
    if name in INNER_MARTS:
        fn, dims = INNER_MARTS[name]
        return fn(star_trip_view(star, dims, how="inner", row_counts=row_counts))
    fn, dims = LEFT_MARTS[name]
    return fn(star_trip_view(star, dims, how="left", row_counts=row_counts))


# --- Date marts straight from clean trips: aggregate first, then attach dates ----


def date_rollup(
    trips: DataFrame,
    keys: dict[str, Column],
    counted: Column,
    how: str,
    month_alias: str = "nome_mese",
    count_alias: str = "numero_corse",
    avg_alias: str | None = None,
    avg_of: str = "Total_amount",
) -> DataFrame:
    """Trips (and a mean) per date month name and ``keys``, in one scan of ``trips``.

    ``trips`` are clean trips.  One hash aggregation groups them by date, the
    date dimension's priority columns and the mart keys (NULL for trips not
    ``counted``), counting only counted trips.  Because the priority columns
    follow the date, this pre-aggregate has about one row per date and key
    combination.  The date attributes are then chosen from the same
    pre-aggregate, exactly as the date dimension chooses them, joined to the
    counted groups (``how`` is ``inner`` or ``left``) and rolled up by month
    name.  Trips are scanned and shuffled once, as partial aggregates; the
    date choice is a window over the pre-aggregate, partitioned by date, whose
    groups are bounded by the key combinations of one day, not by its trips.
    """
    from tripmart.operators.dimensions import DATE_ATTRIBUTES, DATE_PRIORITY

    prio = [F.col(p) for p in DATE_PRIORITY]
    key_cols = [F.when(counted, e).alias(n) for n, e in keys.items()]
    aggs = [F.count(F.when(counted, 1)).alias("_n")]
    if avg_alias:
        value = F.col(avg_of)
        aggs += [F.sum(F.when(counted, value)).alias("_s"), F.count(F.when(counted, value)).alias("_c")]
    pre = trips.groupBy(F.col("Date"), *prio, *key_cols).agg(*aggs)

    attrs = [src for _, src in DATE_ATTRIBUTES]
    order = list(dict.fromkeys([*DATE_PRIORITY, *attrs]))
    best = F.min(F.struct(*[F.col(c) for c in order])).over(Window.partitionBy("Date"))
    month = F.when(F.col("Date").isNotNull(), best.getField("FiscalMonthName"))
    joined = pre.withColumn("_month", month).where(F.col("_n") > 0)
    if how == "inner":
        joined = joined.where(F.col("Date").isNotNull())
    out = [F.sum("_n").cast("long").alias(count_alias)]
    if avg_alias:
        out.append(F.try_divide(F.sum("_s"), F.sum("_c")).cast("double").alias(avg_alias))
    return joined.groupBy(F.col("_month").alias(month_alias), *keys).agg(*out)


def _taxi_key() -> Column:
    taxi_ok = F.col("TaxiColor").isNotNull() & code_int(F.col("Trip_type")).isNotNull()
    return F.when(taxi_ok, F.col("TaxiColor"))


def _pu_zone_key() -> Column:
    pu_ok = _all_present([code_int(F.col("PU_location_ID")), F.col("PU_borough"), F.col("PU_zone")])
    return F.when(pu_ok, F.col("PU_zone"))


def _abs_minutes_positive() -> Column:
    return F.abs(F.col("durata_viaggio_minuti")) > 0


def trips_by_month_clean(clean: DataFrame) -> DataFrame:
    """Mart 1 from clean trips: trips whose date resolves, per month name."""
    return date_rollup(clean, {}, F.col("Date").isNotNull(), "inner")


def trip_summary_clean(clean: DataFrame) -> DataFrame:
    """Mart 6 from clean trips."""
    keys = {
        "taxi_color": _taxi_key(),
        "payment_type": code_int(F.col("Payment_type")),
        "zone": _pu_zone_key(),
    }
    resolved = _abs_minutes_positive() & F.col("Date").isNotNull()
    for e in keys.values():
        resolved = resolved & e.isNotNull()
    out = date_rollup(clean, keys, resolved, "inner", avg_alias="avg_importo")
    return out.select("nome_mese", "taxi_color", "payment_type", "zone", "numero_corse", "avg_importo").orderBy(
        F.col("nome_mese").asc_nulls_first()
    )


def trips_by_month_left_clean(clean: DataFrame) -> DataFrame:
    """Mart 1, left form, from clean trips."""
    out = date_rollup(
        clean, {}, _abs_minutes_positive(), "left", month_alias="FiscalMonthName", count_alias="len"
    )
    return out.orderBy(F.col("FiscalMonthName").asc_nulls_first())


def trip_summary_left_clean(clean: DataFrame) -> DataFrame:
    """Mart 6, left form, from clean trips: unresolved attributes form NULL groups."""
    keys = {
        "taxi_color": _taxi_key(),
        "payment_type": code_int(F.col("Payment_type")).cast("string"),
        "zone": _pu_zone_key(),
    }
    out = date_rollup(clean, keys, _abs_minutes_positive(), "left", avg_alias="avg_importo")
    return out.select("nome_mese", "taxi_color", "payment_type", "zone", "avg_importo", "numero_corse").orderBy(
        F.col("nome_mese").asc_nulls_first()
    )

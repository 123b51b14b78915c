"""Mart jobs over the feeds: the six star marts in inner and left form, and
further analyses of clean trips.

Each job cleans the feeds lazily and aggregates in the same pass.  Marts that
report the date dimension's month name aggregate first and attach the month
names to the aggregated groups, so the feeds are still scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions import calendar as cal
from tripmart.functions.clock import clock_hour, day_part, wrapped_seconds
from tripmart.functions.text import code_int
from tripmart.operators import marts as m
from tripmart.plans import inputs
from tripmart.sources.tables import read_zones


def trip_view(spark: SparkSession, base: str) -> DataFrame:
    """Star view of clean trips for marts that read no date attribute."""
    return m.clean_trip_view(inputs.clean_trips(spark, base), with_dates=False)


# --- The six marts, inner-join form -------------------------------------------


def trips_by_month(spark: SparkSession, base: str) -> DataFrame:
    return m.trips_by_month_clean(inputs.clean_trips(spark, base))


def avg_total_by_pickup_zone(spark: SparkSession, base: str) -> DataFrame:
    return m.avg_total_by_pickup_zone(trip_view(spark, base))


def avg_duration_by_color(spark: SparkSession, base: str) -> DataFrame:
    return m.avg_duration_by_color(trip_view(spark, base))


def avg_tip_by_payment(spark: SparkSession, base: str) -> DataFrame:
    return m.avg_tip_by_payment(trip_view(spark, base))


def trips_by_dropoff_borough(spark: SparkSession, base: str) -> DataFrame:
    return m.trips_by_dropoff_borough(trip_view(spark, base))


def trip_summary(spark: SparkSession, base: str) -> DataFrame:
    return m.trip_summary_clean(inputs.clean_trips(spark, base))


# --- The six marts, left-join form --------------------------------------------


def trips_by_month_left(spark: SparkSession, base: str) -> DataFrame:
    return m.trips_by_month_left_clean(inputs.clean_trips(spark, base))


def avg_total_by_pickup_zone_left(spark: SparkSession, base: str) -> DataFrame:
    return m.avg_total_by_pickup_zone_left(trip_view(spark, base))


def avg_duration_by_color_left(spark: SparkSession, base: str) -> DataFrame:
    return m.avg_duration_by_color_left(trip_view(spark, base))


def avg_tip_by_payment_left(spark: SparkSession, base: str) -> DataFrame:
    return m.avg_tip_by_payment_left(trip_view(spark, base))


def trips_by_dropoff_borough_left(spark: SparkSession, base: str) -> DataFrame:
    return m.trips_by_dropoff_borough_left(trip_view(spark, base))


def trip_summary_left(spark: SparkSession, base: str) -> DataFrame:
    return m.trip_summary_left_clean(inputs.clean_trips(spark, base))


# --- Further analyses of clean trips --------------------------------------------


def _count(alias: str = "numero_corse") -> Column:
    return F.count(F.lit(1)).alias(alias)


def _avg(col: Column | str, alias: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c).cast("double").alias(alias)


def _sum(col: str, alias: str) -> Column:
    return F.sum(F.col(col)).cast("double").alias(alias)


def _abs_minutes() -> Column:
    return F.abs(F.col("durata_viaggio_minuti"))


def _dated(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("Date").isNotNull())


def calendar_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Calendar attributes of every distinct trip date of both feeds."""
    green, yellow = inputs.feeds(spark, base)
    dates = green.select("Date").unionByName(yellow.select("Date")).where(F.col("Date").isNotNull())
    d = F.col("date")
    return (
        dates.distinct()
        .select(F.col("Date").alias("date"))
        .select(
            "date",
            cal.fiscal_year(d).alias("year"),
            cal.fiscal_quarter(d).alias("quarter"),
            cal.month_number(d).alias("month"),
            cal.month_of_quarter(d).alias("month_of_quarter"),
            cal.week_of_year(d).alias("week_of_year"),
            cal.day_of_week(d).alias("day_of_week"),
            cal.day_name(d).alias("day_name"),
            cal.month_name(d).alias("month_name"),
            cal.month_year_label(d).alias("month_year_label"),
            cal.quarter_year_label(d).alias("quarter_year_label"),
            cal.day_of_month(d).alias("day_of_month"),
        )
    )


def trips_by_year_month(spark: SparkSession, base: str) -> DataFrame:
    """Trips and mean total per calendar year and month of the trip date."""
    clean = _dated(inputs.clean_trips(spark, base))
    return clean.groupBy(
        F.year("Date").alias("anno"), F.month("Date").alias("mese")
    ).agg(_count(), _avg("Total_amount", "avg_importo"))


def trips_by_pickup_day_part(spark: SparkSession, base: str) -> DataFrame:
    """Trips, mean minutes and mean total per pickup day part."""
    clean = inputs.clean_trips(spark, base)
    return clean.groupBy(day_part(clock_hour(F.col("time_PU"))).alias("fascia_pu")).agg(
        _count(), _avg(_abs_minutes(), "media_durata"), _avg("Total_amount", "media_importo")
    )


def trips_by_pickup_hour(spark: SparkSession, base: str) -> DataFrame:
    """Hourly demand: trips and mean minutes per pickup hour and colour."""
    clean = inputs.clean_trips(spark, base)
    return clean.groupBy(
        clock_hour(F.col("time_PU")).alias("ora_pu"), F.col("TaxiColor").alias("taxi_color")
    ).agg(_count(), _avg(_abs_minutes(), "media_durata"))


def trips_by_vendor(spark: SparkSession, base: str) -> DataFrame:
    """Trips, mean total and mean tip per vendor code."""
    clean = inputs.clean_trips(spark, base)
    return clean.groupBy(F.col("VendorID").cast("int").alias("vendor_code")).agg(
        _count(), _avg("Total_amount", "media_importo"), _avg("Tip_amount", "media_mancia")
    )


def zone_to_zone_trips(spark: SparkSession, base: str) -> DataFrame:
    """Origin-destination matrix by pickup and drop-off location id.

    The hot pickup location spreads over many destination pairs, and the
    partial aggregation collapses each pair per task before the shuffle, so a
    hot key costs one row per task, not one row per trip.
    """
    clean = inputs.clean_trips(spark, base)
    pu, do = code_int(F.col("PU_location_ID")), code_int(F.col("DO_location_ID"))
    return (
        clean.where(pu.isNotNull() & do.isNotNull())
        .groupBy(pu.alias("pu_location_id"), do.alias("do_location_id"))
        .agg(_count(), _avg("Total_amount", "media_importo"), _avg(_abs_minutes(), "media_durata"))
    )


def borough_flows(spark: SparkSession, base: str) -> DataFrame:
    """Trips and revenue between pickup and drop-off borough texts."""
    clean = inputs.clean_trips(spark, base)
    return clean.groupBy(
        F.col("PU_borough").alias("pu_borough"), F.col("DO_borough").alias("do_borough")
    ).agg(_count(), _sum("Total_amount", "totale_importo"))


def borough_flows_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Trips and revenue between pickup and drop-off boroughs per calendar month.

    Follows the borough flow matrix over time; undated trips are left out.
    """
    clean = _dated(inputs.clean_trips(spark, base))
    return clean.groupBy(
        F.col("PU_borough").alias("pu_borough"),
        F.col("DO_borough").alias("do_borough"),
        F.year("Date").alias("anno"),
        F.month("Date").alias("mese"),
    ).agg(_count(), _sum("Total_amount", "totale_importo"))


def trips_by_rate_code(spark: SparkSession, base: str) -> DataFrame:
    """Clean trips and mean total per rate code, a feed column the clean layout drops.

    The rate code rides along the cleaning rules unchanged, so the trips
    counted are exactly the clean trips; unexpected codes (such as 99) and
    NULL keep their own rows.
    """
    from tripmart.operators.cleaning import CLEAN, routed_trips

    green, yellow = inputs.feeds(spark, base)
    routed = routed_trips(
        green, yellow, extra={"rate_code": (F.col("rate_code").cast("int"), F.col("RatecodeID").cast("int"))}
    )
    clean = routed.where(F.col("status") == CLEAN)
    return clean.groupBy("rate_code").agg(_count(), _avg("Total_amount", "media_importo"))


def daily_trips_by_color(spark: SparkSession, base: str) -> DataFrame:
    """Daily trips and revenue per colour."""
    clean = _dated(inputs.clean_trips(spark, base))
    return daily_by_color(clean)


def daily_by_color(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.col("Date").alias("data"), F.col("TaxiColor").alias("taxi_color")).agg(
        _count(), _sum("Total_amount", "totale_importo")
    )


def trips_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Trips and mean total per day of week of the trip date."""
    clean = _dated(inputs.clean_trips(spark, base))
    d = F.col("Date")
    return clean.groupBy(
        cal.day_of_week(d).alias("giorno_settimana"), cal.day_name(d).alias("nome_giorno")
    ).agg(_count(), _avg("Total_amount", "media_importo"))


def payment_mix_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Share of trips per payment code within each calendar month.

    Counts are aggregated per (month, code) first; the month total is a window
    over those few aggregated rows, never over trips.
    """
    clean = _dated(inputs.clean_trips(spark, base))
    per = clean.groupBy(
        F.year("Date").alias("anno"),
        F.month("Date").alias("mese"),
        code_int(F.col("Payment_type")).alias("payment_type"),
    ).agg(_count())
    month = Window.partitionBy("anno", "mese")
    return per.withColumn(
        "quota", F.col("numero_corse") / F.sum("numero_corse").over(month)
    )


def tip_rate_by_payment_and_color(spark: SparkSession, base: str) -> DataFrame:
    """Tip as a share of fare per colour and payment code."""
    clean = inputs.clean_trips(spark, base)
    rated = clean.where((F.col("Fare_amount") > 0) & F.col("Tip_amount").isNotNull())
    return rated.groupBy(
        F.col("TaxiColor").alias("taxi_color"), code_int(F.col("Payment_type")).alias("payment_type")
    ).agg(
        _count(),
        (F.sum("Tip_amount") / F.sum("Fare_amount")).cast("double").alias("tasso_mancia"),
    )


def top_pickup_zones(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` pickup locations with the most clean trips.

    Locations are aggregated first (one row per location id), then a
    distributed top-k keeps ``k`` rows per task before the final merge; the
    rank is numbered over those ``k`` rows only.
    """
    clean = inputs.clean_trips(spark, base)
    loc = code_int(F.col("PU_location_ID"))
    per = clean.where(loc.isNotNull()).groupBy(loc.alias("location_id")).agg(
        _count(), _avg("Total_amount", "media_importo")
    )
    order = [F.col("numero_corse").desc(), F.col("location_id").asc()]
    top = per.orderBy(*order).limit(k)
    ranked = top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank_no", "location_id", "numero_corse", "media_importo")


def revenue_by_borough_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue, tips and trips per pickup borough."""
    clean = _dated(inputs.clean_trips(spark, base))
    return clean.groupBy(
        F.col("PU_borough").alias("borough"), F.year("Date").alias("anno"), F.month("Date").alias("mese")
    ).agg(_count(), _sum("Total_amount", "totale_importo"), _sum("Tip_amount", "totale_mancia"))


def trip_summary_cube(spark: SparkSession, base: str) -> DataFrame:
    """Trips and mean total over colour and payment code with all subtotals."""
    clean = inputs.clean_trips(spark, base)
    cubed = (
        clean.select(
            F.col("TaxiColor").alias("taxi_color"),
            code_int(F.col("Payment_type")).alias("payment_type"),
            "Total_amount",
        )
        .cube("taxi_color", "payment_type")
        .agg(
            F.grouping("taxi_color").alias("_gc"),
            F.grouping("payment_type").alias("_gp"),
            _count(),
            _avg("Total_amount", "avg_importo"),
        )
    )
    return cubed.select(
        "taxi_color",
        "payment_type",
        (F.col("_gc") == 1).alias("all_colors"),
        (F.col("_gp") == 1).alias("all_payments"),
        "numero_corse",
        "avg_importo",
    )


def avg_speed_by_pickup_borough(spark: SparkSession, base: str) -> DataFrame:
    """Mean speed (mph) per pickup borough, with durations wrapped past midnight."""
    clean = inputs.clean_trips(spark, base)
    secs = wrapped_seconds(F.col("durata_viaggio_secondi"))
    timed = clean.where(F.col("Trip_distance") > 0).withColumn("_w", secs).where(F.col("_w") > 0)
    speed = F.col("Trip_distance") / (F.col("_w") / 3600.0)
    return timed.groupBy(F.col("PU_borough").alias("borough")).agg(
        _count(), _avg(speed, "velocita_media")
    )


def trips_by_passenger_count(spark: SparkSession, base: str) -> DataFrame:
    """Trips, mean distance and mean total per passenger count."""
    clean = inputs.clean_trips(spark, base)
    return clean.groupBy(F.col("Passenger_count").alias("passenger_count")).agg(
        _count(), _avg("Trip_distance", "media_distanza"), _avg("Total_amount", "media_importo")
    )


def avg_duration_by_color_wrapped(spark: SparkSession, base: str) -> DataFrame:
    """Mean minutes per colour with trips across midnight measured correctly."""
    clean = inputs.clean_trips(spark, base)
    resolved = clean.where(F.col("TaxiColor").isNotNull() & code_int(F.col("Trip_type")).isNotNull())
    minutes = wrapped_seconds(F.col("durata_viaggio_secondi")) / 60.0
    return resolved.groupBy(F.col("TaxiColor").alias("taxi_color")).agg(_avg(minutes, "media_durata"))


def midnight_crossing_trips(spark: SparkSession, base: str) -> DataFrame:
    """Per colour: clean trips, those whose stored duration is negative, and their share."""
    clean = inputs.clean_trips(spark, base)
    per = clean.groupBy(F.col("TaxiColor").alias("taxi_color")).agg(
        _count(), F.count(F.when(F.col("durata_viaggio_secondi") < 0, 1)).alias("corse_mezzanotte")
    )
    return per.withColumn("quota", F.col("corse_mezzanotte") / F.col("numero_corse"))


def trip_summary_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Trip summary keyed by year and month number, so years stay apart."""
    clean = inputs.clean_trips(spark, base)
    pu = code_int(F.col("PU_location_ID"))
    resolved = (
        F.col("Date").isNotNull()
        & F.col("TaxiColor").isNotNull()
        & code_int(F.col("Trip_type")).isNotNull()
        & code_int(F.col("Payment_type")).isNotNull()
        & pu.isNotNull()
        & F.col("PU_borough").isNotNull()
        & F.col("PU_zone").isNotNull()
        & (F.abs(F.col("durata_viaggio_minuti")) > 0)
    )
    return (
        clean.where(resolved)
        .groupBy(
            F.year("Date").alias("anno"),
            F.month("Date").alias("mese"),
            F.col("TaxiColor").alias("taxi_color"),
            code_int(F.col("Payment_type")).alias("payment_type"),
            F.col("PU_zone").alias("zone"),
        )
        .agg(_count(), _avg("Total_amount", "avg_importo"))
        .orderBy("anno", "mese")
    )


def trips_by_service_zone(spark: SparkSession, base: str) -> DataFrame:
    """Trips and mean total per pickup service area from the zone lookup.

    The lookup has one row per location id and does not grow with the trips;
    it is broadcast after a row-count check.
    """
    from tripmart.operators.dimensions import maybe_broadcast

    clean = inputs.clean_trips(spark, base)
    zones = read_zones(spark, base).select(
        F.col("LocationID").alias("_loc"), F.col("service_zone")
    )
    trips = clean.select(code_int(F.col("PU_location_ID")).alias("_pu"), "Total_amount")
    joined = trips.join(maybe_broadcast(zones), F.col("_pu") == F.col("_loc"), "left")
    return joined.groupBy("service_zone").agg(_count(), _avg("Total_amount", "media_importo"))


def approx_distinct_routes_by_month(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per month: exact trips and an estimate of distinct pickup/drop-off pairs.

    HyperLogLog++ sketches merge per task, so the estimate needs one small
    sketch per month and task rather than the set of pairs.
    """
    clean = _dated(inputs.clean_trips(spark, base))
    pu, do = code_int(F.col("PU_location_ID")), code_int(F.col("DO_location_ID"))
    routes = clean.where(pu.isNotNull() & do.isNotNull())
    return routes.groupBy(F.year("Date").alias("anno"), F.month("Date").alias("mese")).agg(
        _count(),
        F.approx_count_distinct(F.struct(pu, do), rsd).cast("long").alias("rotte_distinte"),
    )


def approx_duration_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per colour: exact trips and approximate median and 90th percentile of wrapped seconds."""
    clean = inputs.clean_trips(spark, base)
    w = wrapped_seconds(F.col("durata_viaggio_secondi"))
    return clean.groupBy(F.col("TaxiColor").alias("taxi_color")).agg(
        _count(),
        F.percentile_approx(w, 0.5, accuracy).cast("int").alias("mediana_secondi"),
        F.percentile_approx(w, 0.9, accuracy).cast("int").alias("p90_secondi"),
    )

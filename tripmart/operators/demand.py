"""Sizing the fleet and the streams: trips under way, daily forecasts, late arrivals.

Each function first counts rows per day, second or pair of dates, and orders
only these counts, so a busy day or feed costs a task no more than a quiet one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import SECONDS_PER_DAY, seconds_of_day, wrapped_seconds


def peak_trips_under_way(clean: DataFrame) -> DataFrame:
    """``(data, taxi_color, max_corse, ora_massimo)``: the busiest second of each day and colour.

    A trip is under way from its pickup second up to, but not including, its
    drop-off second; one over midnight counts on both days.  Undated trips
    are left out.
    """
    day = F.lit(SECONDS_PER_DAY)
    begun = clean.where(F.col("Date").isNotNull()).select(
        "Date",
        F.col("TaxiColor").alias("taxi_color"),
        seconds_of_day(F.col("time_PU")).alias("at"),
        wrapped_seconds(F.col("durata_viaggio_secondi")).alias("lasts"),
    )
    timed = begun.where("lasts > 0").select(
        F.date_add("Date", F.floor(F.col("at") / day).cast("int")).alias("data"),
        "taxi_color",
        (F.col("at") % day).alias("start"),
        (F.col("at") % day + F.col("lasts")).alias("stop"),
    )

    def step(days: int, second, change: int):
        return F.struct(
            F.date_add("data", days).alias("data"), second.cast("int").alias("second"), F.lit(change).alias("change")
        )

    today = F.array(step(0, F.col("start"), 1), step(0, F.least("stop", day), -1))
    tomorrow = F.array(step(1, F.lit(0), 1), step(1, F.col("stop") - day, -1))
    steps = timed.select(
        "taxi_color", F.inline(F.when(F.col("stop") > day, F.concat(today, tomorrow)).otherwise(today))
    )
    changes = steps.groupBy("data", "taxi_color", "second").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("data", "taxi_color").orderBy("second")
    running = changes.withColumn("trips", F.sum("change").over(so_far))
    peak = F.max(F.struct("trips", (-F.col("second")).alias("before"))).alias("peak")
    second = -F.col("peak.before")
    clock = F.format_string(
        "%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60
    )
    return running.groupBy("data", "taxi_color").agg(peak).select(
        "data", "taxi_color", F.col("peak.trips").alias("max_corse"), clock.alias("ora_massimo")
    )


def forecast_daily_demand(
    clean: DataFrame, learn_from: dt.date, learn_to: dt.date, days: int = 28, weeks: int = 8
) -> DataFrame:
    """``(borough, data, corse, previsione)`` for the ``days`` after ``learn_to``.

    The forecast is the mean of the same weekday in the last ``weeks`` weeks of
    learning; days without trips count 0.  Boroughs without a trip on any
    learning day are left out.  ``corse`` is what then happened.
    """
    daily = (
        clean.where(F.col("Date").between(learn_from, learn_to + dt.timedelta(days=days)))
        .groupBy(F.col("PU_borough").alias("borough"), "Date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One entry per day of the span.
    boroughs = daily.groupBy("borough").agg(
        F.map_from_entries(F.collect_list(F.struct("Date", "n"))).alias("trips"), F.min("Date").alias("first")
    )
    ahead = boroughs.where(F.col("first") <= F.lit(learn_to)).select(
        "borough", "trips", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")
    )
    day = F.date_add(F.lit(learn_to), F.col("ahead"))

    def trips_on(date):
        return F.coalesce(F.try_element_at("trips", date), F.lit(0))

    # Whole weeks back to the last learning week.
    back = F.ceil(F.col("ahead") / 7).cast("int")
    same_weekday = F.transform(
        F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: trips_on(F.date_sub(day, ((back + w) * 7).cast("int")))
    )
    total = F.aggregate(same_weekday, F.lit(0).cast("long"), lambda a, b: a + b)
    return ahead.select(
        "borough", day.alias("data"), trips_on(day).alias("corse"), (total / weeks).alias("previsione")
    )


def late_arrivals(arrivals: DataFrame, late_after: int = 7, percent: int = 99) -> DataFrame:
    """How many days rows arrive behind newer trips, per feed and month of receipt.

    A row is late by the days between its trip date and the newest trip date
    received on earlier days (dates after their own receipt ignored); 0 if it
    is newer.  ``late_rows`` are over ``late_after`` days late;
    ``days_for_99`` is the lateness that ``percent`` percent of the dated rows
    don't exceed.
    """
    counted = arrivals.groupBy("feed", "received_on", "trip_date").agg(F.count(F.lit(1)).alias("n"))
    earlier = (
        Window.partitionBy("feed").orderBy(F.unix_date("received_on")).rangeBetween(Window.unboundedPreceding, -1)
    )
    newest = F.max(F.when(F.col("trip_date") <= F.col("received_on"), F.col("trip_date"))).over(earlier)
    behind = F.greatest(F.coalesce(F.datediff("newest", "trip_date"), F.lit(0)), F.lit(0))
    month = ["feed", "anno", "mese"]
    per_lateness = (
        counted.withColumn("newest", newest)
        .select(
            "feed",
            F.year("received_on").alias("anno"),
            F.month("received_on").alias("mese"),
            F.when(F.col("trip_date").isNotNull(), behind).alias("days"),
            "n",
        )
        .groupBy(*month, "days")
        .agg(F.sum("n").alias("n"))
    )
    dated = F.when(F.col("days").isNotNull(), F.col("n"))
    within = F.sum(dated).over(Window.partitionBy(*month).orderBy("days"))
    all_dated = F.sum(dated).over(Window.partitionBy(*month))
    enough = F.col("days").isNotNull() & (100 * F.col("within") >= percent * F.col("dated"))
    return (
        per_lateness.withColumn("within", within)
        .withColumn("dated", all_dated)
        .groupBy(*month)
        .agg(
            F.sum("n").alias("received_rows"),
            F.coalesce(F.sum(F.when(F.col("days").isNull(), F.col("n"))), F.lit(0)).alias("undated_rows"),
            F.coalesce(F.sum(F.when(F.col("days") > late_after, F.col("n"))), F.lit(0)).alias("late_rows"),
            F.min(F.when(enough, F.col("days"))).alias("days_for_99"),
            F.max("days").alias("max_days_late"),
        )
    )

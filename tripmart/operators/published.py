"""Trip records as they are published, turned into the two feeds.

Published records carry location ids and two timestamps without a time zone.
The feeds need dates, clock texts, calendar attributes and the names of boroughs
and zones besides.  All of these are computed here; such columns in the records are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import calendar as cal
from tripmart.operators.dimensions import maybe_broadcast
from tripmart.schemas import GREEN_SCHEMA, YELLOW_SCHEMA


def _with_zone(records: DataFrame, zones: DataFrame, location: str, names: dict[str, str]) -> DataFrame:
    """Adds columns of the zone whose id is in ``location``; ``names`` maps new columns to zone columns."""
    found = zones.select(F.col("LocationID").alias("_location"), *[F.col(z).alias(n) for n, z in names.items()])
    records = records.drop(*names)
    return records.join(found, records[location] == found["_location"], "left").drop("_location")


def _feed(records: DataFrame, schema, computed: dict[str, Column]) -> DataFrame:
    columns = [computed.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    return records.select(*columns)


def _clock(moment: Column) -> Column:
    # As text, since formatting would bring in the session's time zone and its skipped hours.
    return F.substring(moment.cast("string"), 12, 8)


def green_feed(records: DataFrame, zones: DataFrame) -> DataFrame:
    """The green feed of records with ``pickup_datetime`` and ``dropoff_datetime`` as timestamps without a zone."""
    zones = maybe_broadcast(zones)
    records = _with_zone(records, zones, "PULocationID", {"pickup_Borough": "Borough", "pickup_Zone": "Zone"})
    records = _with_zone(records, zones, "DOLocationID", {"dropoff_Borough": "Borough", "dropoff_Zone": "Zone"})
    computed = {
        "pickup_datetime": _clock(F.col("pickup_datetime")),
        "dropoff_datetime": _clock(F.col("dropoff_datetime")),
        "Date": F.to_date("pickup_datetime"),
        "TaxiColor": F.lit("green"),
    }
    return _feed(records, GREEN_SCHEMA, computed)


def yellow_feed(records: DataFrame, zones: DataFrame) -> DataFrame:
    """The yellow feed of records with ``lpep_pickup_datetime`` and ``lpep_dropoff_datetime`` as such timestamps."""
    zones = maybe_broadcast(zones)
    for side, location, lookup in (("PU", "PULocationID", "LocationID_y"), ("DO", "DOLocationID", "LocationID_x")):
        names = {f"Borough_{side}": "Borough", f"Zone_{side}": "Zone", f"service_zone_{side}": "service_zone", lookup: "LocationID"}
        records = _with_zone(records, zones, location, names)
    day = F.to_date("lpep_pickup_datetime")
    computed = {
        "lpep_pickup_datetime": _clock(F.col("lpep_pickup_datetime")),
        "lpep_dropoff_datetime": _clock(F.col("lpep_dropoff_datetime")),
        "Date": day,
        "FiscalYear": cal.fiscal_year(day),
        "FiscalQuarter": cal.fiscal_quarter(day),
        "FiscalMonthNumber": cal.month_number(day),
        "FiscalMonthOfQuarter": cal.month_of_quarter(day),
        "FiscalWeekOfYear": cal.week_of_year(day),
        "DayOfWeek": cal.day_of_week(day),
        "FiscalMonthName": cal.month_name(day),
        "FiscalMonthYear": cal.month_year_label(day),
        "FiscalQuarterYear": cal.fiscal_year(day) * 10 + cal.fiscal_quarter(day),
        "DayOfMonthNumber": cal.day_of_month(day),
        "DayName": cal.day_name(day),
        "TaxiColor": F.lit("yellow"),
    }
    return _feed(records, YELLOW_SCHEMA, computed)

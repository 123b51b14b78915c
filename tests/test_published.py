"""Published records become clean trips with names and calendar of their own."""

import datetime as dt

import pytest

from tripmart.plans.published import load_published
from tripmart.schemas import GREEN_SCHEMA, YELLOW_SCHEMA

ZONES = [(1, "Queens", "Astoria", "Boro"), (2, "Manhattan", 'Upper "East", Side', "Yellow"), (264, "Unknown", None, None)]


def records(spark, schema, times, rows):
    """Made-up records; the columns that the load must not need hold wrong values or are missing."""
    names = {f.name.lower(): f for f in schema.fields}
    kept = ["vendorid", *times, "total_amount", "pulocationid", "dolocationid", "taxicolor"]
    fields = ", ".join(f"{names[k].name} {'timestamp_ntz' if k in times else names[k].dataType.simpleString()}" for k in kept)
    df = spark.createDataFrame([], fields)
    df = spark.createDataFrame(rows, "vendorid int, a timestamp_ntz, b timestamp_ntz, total int, pu int, do int, color string").toDF(*df.columns)
    missing = [f for f in schema.fields if f.name.lower() not in kept and not f.name.startswith(("Fiscal", "Day", "Borough", "Zone", "pickup_", "dropoff_", "Date", "service", "LocationID"))]
    return df.selectExpr("*", *[f"cast(null as {f.dataType.simpleString()}) as `{f.name}`" for f in missing])


@pytest.fixture()
def berlin(spark):
    """A session time zone in which the clocks skip 02:30 on 2021-03-28."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_records_become_clean_trips(spark, scratch, berlin):
    at = lambda day, hour, minute: dt.datetime(2021, 3, day, hour, minute, 5)
    rows = [
        (1, at(28, 2, 30), at(28, 2, 40), 7, 1, 2, "blue"),
        (2, at(28, 23, 50), at(29, 0, 10), 8, 2, 264, "blue"),
        (3, at(28, 9, 0), at(28, 9, 5), 9, 77, 1, "blue"),  # no such zone
        (4, at(28, 9, 0), None, 9, 1, 1, "blue"),
    ]
    zones = spark.createDataFrame(ZONES, "LocationID int, Borough string, Zone string, service_zone string")
    green = records(spark, GREEN_SCHEMA, ["pickup_datetime", "dropoff_datetime"], rows)
    yellow = records(spark, YELLOW_SCHEMA, ["lpep_pickup_datetime", "lpep_dropoff_datetime"], rows)
    result = load_published(spark, green, yellow, zones, f"{scratch}/out")
    got = sorted(result.clean.collect(), key=lambda r: (r.TaxiColor, r.VendorID))
    assert [(r.TaxiColor, r.VendorID) for r in got] == [("green", 1), ("green", 2), ("yellow", 1), ("yellow", 2)]
    for first, second in (got[:2], got[2:]):
        assert (first.Date, first.time_PU, first.durata_viaggio_secondi) == (dt.date(2021, 3, 28), "02:30:05", 600)
        assert (first.PU_zone, first.DO_zone, first.DayName, first.FiscalMonthName) == ("Astoria", 'Upper "East", Side', "Sunday", "March")
        assert (second.durata_viaggio_secondi, second.DO_borough, second.DO_zone) == (1200 - 86400, "Unknown", None)
    assert result.rejects.count() == 2

"""Fleet, forecast, lateness, outlier and recovery results worked out by hand, on trips made up for the tests."""

import datetime as dt

from tripmart.operators import demand, outliers
from tripmart.operators.cleaning import complete_zones


def day(text):
    return dt.date.fromisoformat(text)


def test_peak_counts_a_trip_over_midnight_on_both_days(spark):
    clean = spark.createDataFrame(
        [
            (day("2020-12-31"), "green", "23:50:00", -85200),  # until 00:10:00
            (day("2020-12-31"), "green", "23:55:00", 60),
            (day("2020-12-31"), "green", "23:56:00", 60),  # begins as the one before ends
            (day("2020-12-31"), "yellow", "24:00:00", 30),
            (day("2020-12-31"), None, "10:00:00", 86400),  # no time at all
            (None, "green", "10:00:00", 60),
        ],
        "Date date, TaxiColor string, time_PU string, durata_viaggio_secondi int",
    )
    assert sorted(map(tuple, demand.peak_trips_under_way(clean).collect())) == [
        (day("2020-12-31"), "green", 2, "23:55:00"),
        (day("2021-01-01"), "green", 1, "00:00:00"),
        (day("2021-01-01"), "yellow", 1, "00:00:00"),
    ]


def test_forecast_is_the_mean_of_the_weekday(spark):
    days = ["2021-12-03"] * 3 + ["2021-11-26"] + ["2021-12-10"] * 5
    clean = spark.createDataFrame([("A", day(d)) for d in days] + [("new", day("2021-12-10"))], "PU_borough string, Date date")
    rows = demand.forecast_daily_demand(clean, day("2021-01-01"), day("2021-12-03"), days=14, weeks=2).collect()
    assert len(rows) == 14 and {r.borough for r in rows} == {"A"}
    busy = {r.data: (r.corse, r.previsione) for r in rows if r.previsione or r.corse}
    assert busy == {day("2021-12-10"): (5, 2.0), day("2021-12-17"): (0, 2.0)}


def test_lateness_is_measured_against_earlier_days(spark):
    rows = [
        ("green", "2021-01-01", "2021-01-01"),
        ("green", "2021-01-01", "2020-12-01"),  # nothing came before
        ("green", "2021-01-02", "2030-01-01"),  # a stray date makes nobody late
        ("green", "2021-01-03", "2020-12-22"),  # ten days behind
        ("green", "2021-01-03", None),
        ("yellow", "2021-01-03", None),
    ]
    arrivals = spark.createDataFrame(
        [(f, day(r), d and day(d)) for f, r, d in rows], "feed string, received_on date, trip_date date"
    )
    assert sorted(map(tuple, demand.late_arrivals(arrivals).collect())) == [
        ("green", 2021, 1, 5, 1, 1, 10, 10),
        ("yellow", 2021, 1, 1, 1, 0, None, None),
    ]


def test_outliers_lie_outside_three_quartile_distances(spark):
    trips = [("7", 1.0, 10.0), ("7", 2.0, 10.0), ("7", 3.0, None), ("7", 4.0, 10.0), ("7", 10.001, 10.0), (None, 900.0, 5.0)]
    clean = spark.createDataFrame(
        [("green", None, "08:00:00", *t) for t in trips],
        "TaxiColor string, Date date, time_PU string, PU_location_ID string, Trip_distance double, Total_amount double",
    )
    found = [tuple(r)[3:] for r in outliers.fare_outliers(clean).collect()]
    assert found == [("7", 10.001, 10.0, -4.0, 10.0, 10.0, 10.0, True, False)]


def test_zone_texts_are_filled_only_where_missing(spark):
    zones = spark.createDataFrame([(7, "Queens", "Astoria"), (264, "Unknown", None)], "LocationID int, Borough string, Zone string")
    feed = spark.createDataFrame(
        [(7, None, None, 264, None, None), (7, "queens", None, 8, None, "Park"), (None, None, None, 7, None, "Old")],
        "pu int, pb string, pz string, do int, db string, dz string",
    )
    filled = complete_zones(feed, zones, [("pu", "pb", "pz"), ("do", "db", "dz")])
    assert filled.columns == feed.columns
    assert {tuple(r) for r in filled.collect()} == {
        (7, "Queens", "Astoria", 264, "Unknown", None),
        (7, "queens", "Astoria", 8, None, "Park"),
        (None, None, None, 7, "Queens", "Old"),
    }

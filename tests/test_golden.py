"""Ten hand-written trips, made up for this test, with hand-computed clean, star and mart results.

Locations: 7 is Queens / Astoria, 41 is Manhattan / Central Harlem, 264 and
265 have borough Unknown and no zone, 999 has neither borough nor zone.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tripmart.operators import cleaning, dimensions, marts
from tripmart.schemas import GREEN_SCHEMA, YELLOW_SCHEMA
from tripmart.functions import calendar as cal

ZONES = {7: ("Queens", "Astoria"), 41: ("Manhattan", "Central Harlem"), 264: ("Unknown", None),
         265: ("Unknown", None), 999: (None, None)}

# (row, date, pickup, drop-off, PU, DO, payment, trip type, vendor, tip, total)
GREEN_ROWS = [
    ("g1", "2020-02-29", "08:15:00", "08:27:30", 7, 41, 1, 1, 2, 2, 14),
    ("g2", "2020-12-31", "23:50:00", "00:10:00", 7, 7, 2, 1, 2, 0, 20),
    ("g3", "2021-01-01", "12:00:00", "12:00:00", 7, 7, 1, 1, 2, 0, 3),
    ("g4", "2021-01-03", "09:00:00", "09:10:00", 999, 7, 1, 1, 2, 1, 9),
    ("g5", "2021-01-03", "05:59:00", "06:09:00", 264, 41, 1, 2, 1, 1, 11),
]
YELLOW_ROWS = [
    ("y1", "2020-02-29", "17:59:30.900", "18:05:30.100", 41, 7, 1, 1, 1, 3, 18),
    ("y2", "2020-02-29", "11:00:00.100", "11:00:00.900", 41, 41, 2, 1, 1, 0, 3),
    ("y3", "2021-01-03", "11:59:00.000", "12:29:00.000", 41, 265, None, None, None, 0, 30),
    ("y4", "2020-02-29", "08:15:00.000", "08:15:20.000", 7, 41, 2, 1, 2, 0, -4),
    ("y5", "2020-12-31", "20:00:00.000", "20:00:00.000", 7, 999, 1, 1, 2, 0, 5),
]


def _dec(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.001"))


def green_row(r):
    _, d, pu, do, pul, dol, pay, tt, vendor, tip, total = r
    row = {f.name: None for f in GREEN_SCHEMA.fields}
    row.update(
        vendorid=vendor, pickup_datetime=pu, dropoff_datetime=do, Store_and_fwd_flag="N",
        Passenger_count=1, Trip_distance=_dec(1), Fare_amount=_dec(total - tip), Extra=_dec(0),
        MTA_tax=_dec(0), Tip_amount=_dec(tip), Tolls_amount=_dec(0), Improvement_surcharge=_dec(0),
        Total_amount=_dec(total), Payment_type=pay, Trip_type=tt, TaxiColor="green",
        Date=dt.date.fromisoformat(d), PULocationID=pul, pickup_Borough=ZONES[pul][0],
        pickup_Zone=ZONES[pul][1], DOLocationID=dol, dropoff_Borough=ZONES[dol][0], dropoff_Zone=ZONES[dol][1],
    )
    return tuple(row[f.name] for f in GREEN_SCHEMA.fields)


def yellow_row(r):
    _, d, pu, do, pul, dol, pay, tt, vendor, tip, total = r
    day = dt.date.fromisoformat(d)
    row = {f.name: None for f in YELLOW_SCHEMA.fields}
    row.update(
        VendorID=_dec(vendor), lpep_pickup_datetime=pu, lpep_dropoff_datetime=do, store_and_fwd_flag="N",
        PULocationID=pul, DOLocationID=dol, passenger_count=_dec(1), trip_distance=_dec(1),
        fare_amount=_dec(total - tip), extra=_dec(0), mta_tax=_dec(0), tip_amount=_dec(tip),
        tolls_amount=_dec(0), improvement_surcharge=_dec(0), total_amount=_dec(total),
        payment_type=_dec(pay), trip_type=_dec(tt), LocationID_x=dol, Borough_DO=ZONES[dol][0],
        Zone_DO=ZONES[dol][1], LocationID_y=pul, Borough_PU=ZONES[pul][0], Zone_PU=ZONES[pul][1],
        Date=day, FiscalYear=day.year, FiscalQuarter=(day.month - 1) // 3 + 1, FiscalMonthNumber=day.month,
        DayOfWeek=(day.weekday() + 1) % 7, FiscalMonthName=day.strftime("%B"), DayOfMonthNumber=day.day,
        DayName=day.strftime("%A"), TaxiColor="yellow",
    )
    return tuple(row[f.name] for f in YELLOW_SCHEMA.fields)


@pytest.fixture(scope="module")
def golden(spark):
    green = spark.createDataFrame([green_row(r) for r in GREEN_ROWS], GREEN_SCHEMA)
    yellow = spark.createDataFrame([yellow_row(r) for r in YELLOW_ROWS], YELLOW_SCHEMA)
    return green, yellow


def test_routing(golden):
    green, yellow = golden
    routed = cleaning.routed_trips(green, yellow).collect()
    status = {(r.TaxiColor, r.time_PU): r.status for r in routed}
    counts = {s: sum(1 for r in routed if r.status == s) for s in ("dropped", "rejected", "clean")}
    assert counts == {"dropped": 2, "rejected": 2, "clean": 6}
    assert status[("yellow", "11:00:00")] == "rejected"  # equal after cutting milliseconds
    secs = {r.time_PU: r.durata_viaggio_secondi for r in routed if r.status == "clean"}
    assert secs["08:15:00"] in (750, 20)
    assert secs["23:50:00"] == -85200
    assert secs["05:59:00"] == 600
    assert secs["17:59:30"] == 360
    assert secs["11:59:00"] == 1800


def test_dimension_sizes(golden):
    green, yellow = golden
    clean = cleaning.clean_trips(green, yellow).clean
    sizes = [dimensions.dimension_members(clean, s).count() for s in dimensions.DIMENSIONS]
    assert sizes == [3, 2, 2, 5, 6, 4, 3, 3]


def test_fact_keys(golden, spark):
    green, yellow = golden
    clean = cleaning.clean_trips(green, yellow).clean
    dims = {s.name: dimensions.build_dimension(clean, s) for s in dimensions.DIMENSIONS}
    fact = dimensions.build_fact(clean, dims).collect()
    assert len(fact) == 6
    by_minutes = {round(r.durata_viaggio_minuti, 4): r for r in fact}
    assert by_minutes[1420.0].durata_viaggio_secondi == -85200
    assert by_minutes[10.0].fk_zona_pickup is None  # pickup 264 has no zone
    y3 = by_minutes[30.0]
    assert y3.id_taxi is None and y3.id_pagamento is None and y3.id_fornitore is None
    assert y3.fk_zona_dropoff is None
    assert len({r.id_corsa for r in fact}) == 6 and len({r.id_originale for r in fact}) == 6


def _marts(golden):
    green, yellow = golden
    clean = cleaning.clean_trips(green, yellow).clean
    return marts.clean_trip_view(clean, dimensions.date_members(clean))


def _as_dict(df, nd=6):
    return {tuple(r[:-1]): (round(r[-1], nd) if isinstance(r[-1], float) else r[-1]) for r in df.collect()}


def test_inner_marts(golden):
    v = _marts(golden)
    assert _as_dict(marts.trips_by_month(v)) == {("December",): 1, ("February",): 3, ("January",): 2}
    assert _as_dict(marts.avg_total_by_pickup_zone(v)) == {("Astoria",): 10.0, ("Central Harlem",): 24.0}
    assert _as_dict(marts.avg_duration_by_color(v)) == {("green",): 480.833333, ("yellow",): 3.166667}
    assert _as_dict(marts.avg_tip_by_payment(v)) == {(1,): 2.0, (2,): 0.0}
    assert _as_dict(marts.trips_by_dropoff_borough(v)) == {("Manhattan",): 3, ("Queens",): 2}
    summary = {tuple(r[:4]): (r.numero_corse, r.avg_importo) for r in marts.trip_summary(v).collect()}
    assert summary == {
        ("December", "green", 2, "Astoria"): (1, 20.0),
        ("February", "green", 1, "Astoria"): (1, 14.0),
        ("February", "yellow", 1, "Central Harlem"): (1, 18.0),
        ("February", "yellow", 2, "Astoria"): (1, -4.0),
    }


def test_left_marts(golden):
    v = _marts(golden)
    assert _as_dict(marts.trips_by_month_left(v)) == {("December",): 1, ("February",): 3, ("January",): 2}
    assert _as_dict(marts.avg_total_by_pickup_zone_left(v)) == {
        ("Astoria",): 10.0, ("Central Harlem",): 24.0, (None,): 11.0}
    assert _as_dict(marts.avg_duration_by_color_left(v)) == {
        ("green",): 480.833333, ("yellow",): 3.166667, (None,): 30.0}
    assert _as_dict(marts.avg_tip_by_payment_left(v)) == {(1,): 2.0, (2,): 0.0, (None,): 0.0}
    assert _as_dict(marts.trips_by_dropoff_borough_left(v)) == {("Manhattan",): 3, ("Queens",): 2, (None,): 1}
    rows = marts.trip_summary_left(v).collect()
    got = {tuple(r[:4]): (r.avg_importo, r.numero_corse) for r in rows}
    assert got[("January", "green", "1", None)] == (11.0, 1)
    assert got[("January", None, None, "Central Harlem")] == (30.0, 1)
    assert len(got) == 6
    names = [r.nome_mese for r in rows]
    assert names == sorted(names, key=lambda n: (n is not None, n))


def test_green_wins_date_attributes(spark, golden):
    green, yellow = golden
    # A yellow row whose carried calendar disagrees with the green row of the same date.
    bad = yellow.where("lpep_pickup_datetime = '17:59:30.900'").withColumn("FiscalMonthName", cal.day_name(yellow.Date))
    clean = cleaning.clean_trips(green, bad).clean
    dates = {r.data: r.nome_mese for r in dimensions.date_members(clean).collect()}
    assert dates[dt.date(2020, 2, 29)] == "February"


def test_midnight_wrap_option(golden):
    green, yellow = golden
    clean = cleaning.clean_trips(green, yellow, midnight="wrap").clean
    secs = {r.time_PU: r.durata_viaggio_secondi for r in clean.collect()}
    assert secs["23:50:00"] == 1200

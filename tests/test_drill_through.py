"""Searches in a clustered fact: whole results from a small part of the files."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThanOrEqual, In, IsNull, LessThan

from tripmart.operators.marts import star_trip_view
from tripmart.plans import drill_through as dr
from tripmart.plans.star import star_of_feeds
from tripmart.plans.stored_star import star_through_arrow
from tripmart.schemas import FACT_NAME
from tripmart.sources import arrow_ipc as ai

JUNE = dt.date(2021, 6, 1), dt.date(2021, 6, 30)


@pytest.fixture(scope="module")
def stores(spark, small, tmp_path_factory):
    """The star with a clustered fact, as Parquet and as Arrow files."""
    base = str(tmp_path_factory.mktemp("clustered"))
    star = star_of_feeds(spark, small, f"{base}/star")
    dr.write_clustered_fact(star[FACT_NAME], f"{base}/fact")
    star[FACT_NAME] = spark.read.parquet(f"{base}/fact")
    return base, star, star_through_arrow(spark, star, f"{base}/arrow")


@pytest.mark.parametrize("location,days", [(132, JUNE), (132, (dt.date(1900, 1, 1), dt.date(2100, 1, 1))), (9999, JUNE), (132, JUNE[::-1])])
def test_both_stores_equal_a_search_through_all_trips(stores, location, days):
    _, star, arrow = stores
    everything = star_trip_view(star).where((F.col("pu_location_id") == location) & F.col("data").between(*days))
    expected = everything.select(*dr.DRILL_COLUMNS).collect()
    assert bool(expected) == (location == 132 and days[0] < days[1])
    for tables in (star, arrow):
        assert_same_rows(dr.trips_behind(tables, location, *days).collect(), expected)


def test_a_star_without_trips(spark, stores, scratch):
    _, star, _ = stores
    none = {name: table.limit(0) for name, table in star.items()}
    for tables in (none, star_through_arrow(spark, none, scratch)):
        assert dr.trips_behind(tables, 132, *JUNE).collect() == []


def test_parquet_pages_hold_neighbouring_zones(stores):
    """Over all files in order, the zones only rise, so a zone lies in few pages."""
    base, _, _ = stores
    zones = [z for f in sorted(glob.glob(f"{base}/fact/*.parquet")) for z in pq.read_table(f)["fk_zona_pickup"].to_pylist()]
    assert sorted(zones, key=lambda z: -1 if z is None else z) == zones and len(set(zones)) > 50


def test_few_arrow_batches_are_read(stores):
    base, star, _ = stores
    [zone] = {r[0] for r in star["dim_zona_pickup"].where("location_id = 132").select("id_zona_pickup").limit(1).collect()}
    reader = ai.ArrowIpcReader(ai.list_ipc_files(f"{base}/arrow/{FACT_NAME}"), 4)
    batches = lambda: [b for p in reader.partitions() for b in reader.read(p)]
    everything = batches()
    assert list(reader.pushFilters(filters := [EqualTo(("fk_zona_pickup",), zone)])) == filters
    found = batches()
    assert 0 < len(found) < len(everything) / 2
    rows = lambda part: sum(b["fk_zona_pickup"].to_pylist().count(zone) for b in part)
    assert rows(found) == rows(everything) > 0


def test_ranges_of_filters():
    day = dt.date(1970, 1, 3)
    assert ai.wanted_range(EqualTo(("a",), day)) == ("a", 2, 2)
    assert ai.wanted_range(In(("a",), (5, None, 3))) == ("a", 3, 5)
    assert ai.wanted_range(GreaterThanOrEqual(("a",), 4)) == ("a", 4, None)
    assert ai.wanted_range(LessThan(("a",), 4)) == ("a", None, 4)
    for other in (IsNull(("a",)), EqualTo(("a",), "x"), EqualTo(("a",), 1.5), EqualTo(("a",), dt.datetime(2020, 1, 1)), EqualTo(("a", "b"), 1)):
        assert ai.wanted_range(other) is None
    ranges = {"a": (2, 5), "nulls": (None, None)}
    assert ai.may_match(ranges, [("a", 5, None), ("b", 9, 9)])
    for miss in (("a", 6, None), ("a", None, 1), ("nulls", None, 9)):
        assert not ai.may_match(ranges, [miss])

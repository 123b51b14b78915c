"""Month-by-month loads and the zone upsert are idempotent and keep keys."""

from pyspark.sql import functions as F

from helpers import assert_same_rows
from tripmart.operators.dimensions import ZONE_PICKUP_DIM, dimension_members
from tripmart.plans import inputs
from tripmart.plans.loading import load_month, month_batch, read_loaded, upsert_zone_members
from tripmart.sources.tables import read_green, read_yellow


def test_month_reload_replaces(spark, small, scratch):
    green, yellow = read_green(spark, small), read_yellow(spark, small)
    months = ["2020-02", "2019-07", None, "2020-02"]
    for m in months:
        load_month(spark, month_batch(green, m), month_batch(yellow, m), f"{scratch}/t", m)
    got = read_loaded(spark, f"{scratch}/t")
    clean = inputs.clean_trips(spark, small)
    d = F.col("Date")
    expected = clean.where(
        d.isNull() | (F.date_format(d, "yyyy-MM").isin("2020-02", "2019-07"))
    )
    assert_same_rows(got.collect(), expected.collect())
    rejected = read_loaded(spark, f"{scratch}/t", "rejected")
    expected_rejects = inputs.rejected_trips(spark, small).where(
        d.isNull() | (F.date_format(d, "yyyy-MM").isin("2020-02", "2019-07"))
    )
    assert_same_rows(rejected.collect(), expected_rejects.collect())


def test_upsert_keeps_keys(spark, small, scratch):
    clean = inputs.clean_trips(spark, small)
    store = f"{scratch}/zones"
    first = clean.where(F.month("Date") <= 6)
    upsert_zone_members(spark, store, first, exists=False)
    before = {tuple(r[:3]): r[3] for r in spark.read.parquet(store).collect()}
    upsert_zone_members(spark, store, clean, exists=True)
    upsert_zone_members(spark, store, clean, exists=True)
    after = {tuple(r[:3]): r[3] for r in spark.read.parquet(store).collect()}
    assert all(after[k] == v for k, v in before.items())
    assert len(set(after.values())) == len(after)
    members = {tuple(r) for r in dimension_members(clean, ZONE_PICKUP_DIM).collect()}
    assert set(after) == members


def test_reload_leaves_nothing_of_the_month_behind(spark, small, scratch):
    green, yellow = read_green(spark, small), read_yellow(spark, small)
    table = f"{scratch}/t"
    for m in ("2020-02", "2019-07"):
        load_month(spark, month_batch(green, m), month_batch(yellow, m), table, m)
    other = read_loaded(spark, table).where(F.month("Date") == 7).count()
    load_month(spark, green.limit(0), yellow.limit(0), table, "2020-02")
    assert read_loaded(spark, table).count() == other > 0
    load_month(spark, green.limit(0), yellow.limit(0), table, "2019-07")
    assert read_loaded(spark, table).count() == read_loaded(spark, table, "rejected").count() == 0

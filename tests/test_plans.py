"""Physical plan checks: no Python UDFs, no shuffle in cleaning, broadcast lookups."""

from pyspark.sql import functions as F

from tripmart.functions import clock
from tripmart.operators import dimensions, quality
from tripmart.plans import inputs, marts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_shuffle_or_python(spark, small):
    plan = _plan(inputs.clean_trips(spark, small))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_reach_the_scan(spark, small):
    plan = _plan(inputs.clean_trips(spark, small))
    assert "PushedFilters: [IsNotNull(pickup_Borough), IsNotNull(dropoff_Borough)" in plan


def test_fact_lookups_are_broadcast(spark, small):
    clean = inputs.clean_trips(spark, small)
    dims = {s.name: dimensions.build_dimension(clean, s).checkpoint() for s in dimensions.DIMENSIONS}
    plan = _plan(dimensions.build_fact(clean, dims))
    assert plan.count("BroadcastHashJoin") == 8
    assert "SortMergeJoin" not in plan


def test_a_day_part_parses_its_clock_text_once(spark):
    times = spark.createDataFrame([("08:15:00",), ("x",)], "t string")
    parts = times.select(clock.day_part(clock.clock_hour(F.col("t"))).alias("part"))
    assert [r[0] for r in parts.collect()] == ["Mattina", "Sconosciuta"]
    assert parts._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_marts_aggregate_partially(spark, small):
    plan = _plan(marts.avg_total_by_pickup_zone(spark, small))
    assert "partial_avg" in plan


def test_lookups_fall_back_to_shuffle_joins_above_the_limit(spark, small):
    from helpers import assert_same_rows

    clean = inputs.clean_trips(spark, small)
    dims = {s.name: dimensions.build_dimension(clean, s).checkpoint() for s in dimensions.DIMENSIONS}
    broadcast_fact = dimensions.build_fact(clean, dims)
    expected = broadcast_fact.drop("id_corsa", "id_originale").collect()
    spark.conf.set("tripmart.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = dimensions.build_fact(clean, dims)
        plan = _plan(shuffled)
        assert "BroadcastHashJoin" not in plan
        assert_same_rows(shuffled.drop("id_corsa", "id_originale").collect(), expected)
    finally:
        spark.conf.unset("tripmart.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_duplicates_are_counted_over_digests(spark):
    rows = [("a", None, 1.0), ("a", None, 1.0), ("a", "", 1.0), (None, "a", 0.0), (None, "a", -0.0)]
    found = quality.duplicate_rows(spark.createDataFrame(rows, "x string, y string, z double"), "green")
    assert tuple(found.first()) == ("green", 5, 3, 2, 2)
    assert "hashpartitioning(_digest" in _plan(found)

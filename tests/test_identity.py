"""Ids depend on a trip's values alone; refunds and charges pair one to one."""

from collections import Counter

from pyspark.sql import functions as F

from tripmart.operators.identity import AMOUNTS, with_durable_ids, with_settled_refunds
from tripmart.plans import inputs
from tripmart.schemas import CLEAN_COLUMNS


def test_ids_survive_a_rebuild_and_the_loss_of_other_trips(spark, small):
    clean = inputs.clean_trips(spark, small)
    first = with_durable_ids(clean)
    ids = Counter(tuple(r) for r in first.collect())
    assert len({row[-1] for row in ids}) == sum(ids.values()) == clean.count()
    again = with_durable_ids(clean.repartition(7, "Trip_distance"))
    assert Counter(tuple(r) for r in again.collect()) == ids
    distinct = clean.dropDuplicates().where("Total_amount > 10")
    fewer = {tuple(r) for r in with_durable_ids(distinct).collect()}
    assert fewer and fewer <= set(ids)
    assert all(row[-1].endswith("-1") for row in fewer)


def test_null_differs_from_empty_text(spark, small):
    trip = inputs.clean_trips(spark, small).limit(1)
    both = trip.withColumn("PU_zone", F.lit(None).cast("string")).union(trip.withColumn("PU_zone", F.lit("")))
    assert {r.id_durevole[-2:] for r in with_durable_ids(both).collect()} == {"-1"}


def expected_pairs(rows):
    """Number of settled trips per distinct trip, by matching refunds to charges one by one."""
    at = [CLEAN_COLUMNS.index(a) for a in AMOUNTS]
    left, settled = Counter(rows), Counter()
    for row in rows:
        if row[at[-1]] is not None and row[at[-1]] < 0:
            charge = tuple((0.0 if v == 0 else -v) if i in at and v is not None else v for i, v in enumerate(row))
            if left[charge] > 0 and left[row] > 0:
                left[charge] -= 1
                left[row] -= 1
                settled[charge] += 1
                settled[row] += 1
    return settled


def test_refunds_settle_as_many_charges_as_match(spark, small):
    clean = inputs.clean_trips(spark, small)
    refunds = clean.where("Total_amount < 0")
    charges = refunds.withColumns({a: -F.col(a) for a in AMOUNTS})
    trips = clean.union(charges).union(charges.limit(3)).union(refunds.limit(5)).cache()
    got = with_settled_refunds(trips).collect()
    assert Counter(tuple(r)[:-1] for r in got) == Counter(map(tuple, trips.collect()))
    expected = expected_pairs([tuple(r) for r in trips.collect()])
    assert Counter(tuple(r)[:-1] for r in got if r.stornata) == expected and sum(expected.values()) > 10
    assert abs(sum(r.Total_amount for r in got if r.stornata)) < 1e-6


def test_only_trips_that_repeat_are_shuffled(spark, small):
    clean = inputs.clean_trips(spark, small)
    refunds = clean.where("Total_amount < 0")
    trips = clean.union(clean.limit(20)).union(refunds.withColumns({a: -F.col(a) for a in AMOUNTS})).cache()
    for mark in (with_durable_ids, with_settled_refunds):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            marked = mark(trips)
            assert "SortMergeJoin" not in marked._jdf.queryExecution().executedPlan().toString()
            expected = Counter(map(tuple, marked.collect()))
            # Too many to be sent to every task: the same result by a shuffle of all trips.
            spark.conf.set("tripmart.broadcast.maxRows", "0")
            assert Counter(map(tuple, mark(trips).collect())) == expected
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
            spark.conf.unset("tripmart.broadcast.maxRows")

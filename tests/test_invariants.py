"""Laws of the cleaning and the star build on the smallest tables."""

from pyspark.sql import functions as F

from tripmart.operators import dimensions
from tripmart.plans import inputs
from tripmart.plans.star import build_star


def test_star_keys_resolve_to_natural_keys(spark, small, scratch):
    clean = inputs.clean_trips(spark, small)
    star = build_star(spark, clean, scratch)
    fact = star["fatt_corsa_taxi"]
    assert fact.count() == clean.count()
    assert fact.select("id_corsa").distinct().count() == fact.count()
    for spec in dimensions.DIMENSIONS:
        dim = star[spec.name]
        assert dim.select(spec.key).distinct().count() == dim.count()
        assert dim.where(F.col(spec.key).isNull()).count() == 0
    # Trips counted through their keys equal trips counted by their own natural values.
    dd = star["dim_data"]
    via_key = fact.join(dd, "id_data").groupBy("data").count()
    direct = clean.where(F.col("Date").isNotNull()).groupBy(F.col("Date").alias("data")).count()
    assert sorted(via_key.collect()) == sorted(direct.collect())
    zp = star["dim_zona_pickup"].withColumnRenamed("id_zona_pickup", "fk_zona_pickup")
    via_zone = fact.join(zp, "fk_zona_pickup").groupBy("location_id", "borough", "zone").count()
    complete = clean.where("PU_location_ID IS NOT NULL AND PU_borough IS NOT NULL AND PU_zone IS NOT NULL")
    direct_zone = complete.groupBy(
        F.col("PU_location_ID").cast("int").alias("location_id"),
        F.col("PU_borough").alias("borough"),
        F.col("PU_zone").alias("zone"),
    ).count()
    assert sorted(via_zone.collect()) == sorted(direct_zone.collect())


def test_keys_do_not_depend_on_partitioning(spark, small):
    clean = inputs.clean_trips(spark, small)
    spec = dimensions.ZONE_PICKUP_DIM
    a = dimensions.build_dimension(clean, spec)
    b = dimensions.build_dimension(clean.repartition(7), spec)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_distributed_keys_equal_single_task_keys(spark):
    rows = [(i % 37 if i % 11 else None, f"b{i % 5}", f"z{i}" if i % 13 else None) for i in range(2000)]
    members = spark.createDataFrame(rows, "location_id int, borough string, zone string").dropDuplicates()
    natural = ["location_id", "borough", "zone"]
    one = dimensions.add_surrogate_key(members, natural, "k", distributed=False)
    many = dimensions.add_surrogate_key(members.repartition(9), natural, "k", distributed=True)
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
    # Brute force: the key is the member's position in natural-key order, NULLs first.
    expected = sorted({r for r in rows}, key=lambda r: tuple((x is not None, x or 0 if i == 0 else x or "") for i, x in enumerate(r)))
    got = {tuple(r[:3]): r[3] for r in many.collect()}
    assert [got[r] for r in expected] == list(range(len(expected)))

"""Marts over the stored star equal the marts computed straight from clean trips."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tripmart.operators import marts as m
from tripmart.operators.dimensions import normalize_star_types
from tripmart.plans import inputs
from tripmart.plans import marts as jobs
from tripmart.plans.star import build_star

NAMES = list(m.INNER_MARTS) + list(m.LEFT_MARTS)


@pytest.fixture(scope="module")
def stored(spark, small):
    import tempfile

    return build_star(spark, inputs.clean_trips(spark, small), tempfile.mkdtemp(prefix="tripmart-star-"))


@pytest.mark.parametrize("name", NAMES)
def test_star_mart_equals_clean_mart(spark, small, stored, name):
    from_star = m.mart_from_star(stored, name)
    from_clean = getattr(jobs, name)(spark, small)
    assert from_star.columns == from_clean.columns
    assert_same_rows(from_star.collect(), from_clean.collect())


def test_normalize_star_types_accepts_alternate_names(stored):
    fact = stored["fatt_corsa_taxi"].withColumnRenamed("fk_zona_pickup", "id_zona_pickup")
    fact = fact.withColumn("Total_amount", F.col("Total_amount").cast("decimal(18,3)"))
    dd = stored["dim_data"].withColumnRenamed("nome_mese", "FiscalMonthName").withColumn(
        "id_data", F.col("id_data").cast("int")
    )
    star = normalize_star_types({**stored, "fatt_corsa_taxi": fact, "dim_data": dd})
    assert "fk_zona_pickup" in star["fatt_corsa_taxi"].columns
    assert dict(star["fatt_corsa_taxi"].dtypes)["Total_amount"] == "double"
    assert dict(star["dim_data"].dtypes)["id_data"] == "bigint"
    assert_same_rows(
        m.mart_from_star(star, "trip_summary").collect(), m.mart_from_star(stored, "trip_summary").collect()
    )


def test_aggregate_helpers(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 3.0), (None, 5.0)], "k string, v double")
    got = m.aggregate_by(df, ["k"], {"n": ("count", None), "nv": ("count", "v"), "s": ("sum", "v")}).collect()
    assert sorted(map(tuple, got), key=str) == sorted([("a", 2, 1, 1.0), ("b", 1, 1, 3.0), (None, 1, 1, 5.0)], key=str)
    assert {r.k: r.avg_v for r in m.mean_by(df, ["k"], "v", "avg_v").collect()} == {"a": 1.0, "b": 3.0, None: 5.0}
    assert [r.k for r in m.sort_by(df, ["k"]).collect()][0] is None

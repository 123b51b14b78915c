"""Expected fares: quality on real feeds, independence from amounts, odd trips."""

import random
import statistics

from pyspark.sql import functions as F

from tripmart.operators.fares import learn_rates, with_expected_fare
from tripmart.plans import inputs
from tripmart.plans.fares import expected_fares

SCHEMA = "TaxiColor string, Trip_distance double, durata_viaggio_secondi int, Fare_amount double"


def made_up_trips(spark):
    """Green trips cost 3 + 2 a mile + 0.5 a minute, yellow ones a dollar more; some are refunds or mistyped."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        miles, seconds, color = rng.uniform(0.5, 20), rng.randint(60, 5000), rng.choice(["green", "yellow"])
        fare = 3 + 2 * miles + seconds / 120 + (color == "yellow")
        rows.append((color, miles, seconds, -fare if i % 40 == 0 else fare * 9 if i % 41 == 0 else fare))
    return spark.createDataFrame(rows, SCHEMA)


def test_rates_are_found_again(spark):
    rates = learn_rates(made_up_trips(spark))
    odd = [("green", 10.0, 600, None), ("yellow", 10.0, 600, -5.0), ("yellow", 10.0, 600 - 86400, 1e9), ("red", 10.0, 600, 0.0), (None, None, None, 0.0), ("green", 9999.99, 600, 0.0)]
    found = [r.tariffa_attesa for r in with_expected_fare(spark.createDataFrame(odd, SCHEMA), rates).collect()]
    assert found[0] == 28 and found[1] == found[2] == 29 and 28 < found[3] < 29
    assert all(0 < fare < 60 for fare in found)


def test_nothing_to_learn_from(spark):
    trips = spark.createDataFrame([("green", 1.0, 60, 5.0)], SCHEMA)
    assert with_expected_fare(trips, learn_rates(trips.limit(0))).first().tariffa_attesa == 0
    assert with_expected_fare(trips, learn_rates(trips)).first().tariffa_attesa == 5


def test_closer_than_a_constant(spark, small):
    rows = expected_fares(spark, small).collect()
    before = inputs.clean_trips(spark, small).where((F.col("Date") < "2021-10-01") & F.col("Fare_amount").isNotNull())
    usual = statistics.median(r[0] for r in before.select("Fare_amount").collect())
    error = sum(abs(r.tariffa_attesa - r.Fare_amount) for r in rows)
    assert len(rows) > 100 and error <= 0.3 * sum(abs(usual - r.Fare_amount) for r in rows)

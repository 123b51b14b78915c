"""Approximate analyses checked against exact brute-force answers."""

from pyspark.sql import functions as F

from tripmart.functions.clock import wrapped_seconds
from tripmart.functions.text import code_int
from tripmart.plans import inputs
from tripmart.plans.marts import approx_distinct_routes_by_month, approx_duration_quantiles


def test_distinct_routes_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {(r.anno, r.mese): (r.numero_corse, r.rotte_distinte) for r in approx_distinct_routes_by_month(spark, base).collect()}
    clean = inputs.clean_trips(spark, base)
    pu, do = code_int(F.col("PU_location_ID")), code_int(F.col("DO_location_ID"))
    exact = (
        clean.where(F.col("Date").isNotNull() & pu.isNotNull() & do.isNotNull())
        .groupBy(F.year("Date").alias("anno"), F.month("Date").alias("mese"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct(pu, do).alias("d"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        n, est = got[(r.anno, r.mese)]
        assert n == r.n
        assert abs(est - r.d) <= 0.05 * r.d


def test_quantiles_within_one_percent_of_rank(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {r.taxi_color: r for r in approx_duration_quantiles(spark, base).collect()}
    clean = inputs.clean_trips(spark, base)
    rows = clean.select("TaxiColor", wrapped_seconds(F.col("durata_viaggio_secondi")).alias("w")).collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault(r.TaxiColor, []).append(r.w)
    assert set(groups) == set(got)
    for color, values in groups.items():
        values.sort()
        n = len(values)
        assert got[color].numero_corse == n
        for q, v in ((0.5, got[color].mediana_secondi), (0.9, got[color].p90_secondi)):
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1

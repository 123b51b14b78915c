"""The load from CSV feeds and the comparison of marts over two stored stars."""

from test_golden import golden

from tripmart.operators.cleaning import clean_trips
from tripmart.plans.star import build_star
from tripmart.plans.stored_star import arrow_fact, compare_marts, star_through_arrow
from tripmart.sources.arrow_ipc import read_arrow_ipc, write_arrow_ipc


def test_marts_over_parquet_and_arrow(spark, golden, scratch):
    star = build_star(spark, clean_trips(*golden).clean, f"{scratch}/star")
    rows = compare_marts(star, star_through_arrow(spark, star, f"{scratch}/arrow")).collect()
    by_zone = {r.zone: (r.mean_inner, r.mean_left) for r in rows if r.mart == "avg_total_by_pickup_zone"}
    assert by_zone == {"Astoria": (10.0, 10.0), "Central Harlem": (24.0, 24.0), None: (None, 11.0)}
    months = {r.nome_mese: (r.trips_inner, r.trips_left) for r in rows if r.mart == "trips_by_month"}
    assert months == {"December": (1, 1), "February": (3, 3), "January": (2, 2)}


def test_marts_load_only_their_columns_from_arrow(spark, golden, scratch):
    star = build_star(spark, clean_trips(*golden).clean, f"{scratch}/star")
    loaded = star_through_arrow(spark, star, f"{scratch}/arrow")
    asked = []

    def fact(columns):
        asked.append(arrow_fact(spark, f"{scratch}/arrow", columns))
        return asked[-1]

    narrow = compare_marts(star, loaded, fact)
    assert sorted(narrow.collect(), key=str) == sorted(compare_marts(star, loaded).collect(), key=str)
    # Of 21 columns, a mart loads its keys and three measures.
    assert [len(f.columns) for f in asked] == [4, 4, 4, 4, 4, 7]
    assert all(f.count() == 6 for f in asked)


def test_arrow_files_of_a_table_without_rows(spark, scratch):
    empty = spark.createDataFrame([], "a long, b string, c double, d date")
    assert write_arrow_ipc(empty, f"{scratch}/none") == 0
    again = read_arrow_ipc(spark, f"{scratch}/none")
    assert again.collect() == [] and again.dtypes == empty.dtypes

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripmart.functions import calendar as cal
from tripmart.functions import clock
from tripmart.functions import text


def one(spark, expr, value, ddl):
    df = spark.createDataFrame([(value,)], f"v {ddl}")
    return df.select(expr(F.col("v")).alias("r")).first().r


def test_week_of_year_starts_on_sunday(spark):
    cases = {"2000-12-31": 54, "2020-12-31": 53, "2021-01-01": 1, "2021-01-03": 2, "2023-01-01": 1}
    for d, week in cases.items():
        assert one(spark, cal.week_of_year, dt.date.fromisoformat(d), "date") == week


def test_day_of_week_is_zero_on_sunday(spark):
    assert one(spark, cal.day_of_week, dt.date(2023, 1, 1), "date") == 0


def test_labels(spark):
    d = dt.date(2020, 2, 29)
    assert one(spark, cal.month_year_label, d, "date") == "Feb 2020"
    assert one(spark, cal.quarter_year_label, d, "date") == "Q1 2020"
    assert one(spark, cal.quarter_year_label, None, "date") is None
    assert one(spark, cal.day_name, d, "date") == "Saturday"
    assert one(spark, cal.month_name, d, "date") == "February"
    assert one(spark, cal.day_name, None, "date") is None
    assert one(spark, cal.month_name, None, "date") is None


def test_clock_parsing(spark):
    def secs(c):
        return clock.seconds_of_day(clock.truncate_time(c))

    assert one(spark, secs, "08:15:00.900", "string") == 29700
    assert one(spark, secs, "24:00:00", "string") == 86400
    assert one(spark, secs, "7:05:09", "string") == 25509
    for bad in ["08:15", "x", "", "xx:15:00", "--:--:--", None]:
        assert one(spark, secs, bad, "string") is None


def test_day_part(spark):
    expected = {5: "Notte", 6: "Mattina", 11: "Mattina", 12: "Pomeriggio", 17: "Pomeriggio",
                18: "Sera", 23: "Sera", 24: "Sconosciuta", None: "Sconosciuta"}
    for h, label in expected.items():
        assert one(spark, clock.day_part, h, "int") == label


def test_wrapped_seconds(spark):
    assert one(spark, clock.wrapped_seconds, -85200, "int") == 1200
    assert one(spark, clock.wrapped_seconds, 600, "int") == 600


def test_decimal_comma(spark):
    assert one(spark, text.parse_decimal_comma, "-12,5", "string") == -12.5
    assert one(spark, text.parse_decimal_comma, "12.5", "string") == 12.5


def test_masks(spark):
    assert one(spark, lambda c: text.mask_amount(c, 2), 12.0, "double") == "12"
    assert one(spark, lambda c: text.mask_amount(c, 2), 0.125, "double") == "0.12"
    assert one(spark, lambda c: text.mask_amount(c, 2), 0.135, "double") == "0.14"
    assert one(spark, lambda c: text.mask_amount(c, 3), -4.5, "double") == "-4.5"
    assert one(spark, text.mask_minutes, 1 / 3, "double") == "0,3333333333"
    assert one(spark, text.mask_minutes, 12.0, "double") == "12,0"
    assert one(spark, text.mask_minutes, -1420.0, "double") == "-1420,0"
    assert one(spark, text.mask_minutes, 0.0, "double") == "0,0"


def test_flags(spark):
    cases = {"Y": "Y", "y": "Y", "yes": "Y", "TRUE": "Y", "1": "Y", "N": "N", "n": "N",
             "Y ": "N", "false": "N", None: None}
    for raw, flag in cases.items():
        assert one(spark, text.normalize_flag, raw, "string") == flag


def test_codes(spark):
    assert one(spark, text.code_text, 1, "int") == "1"
    df = spark.createDataFrame([("1.000",)], "v string")
    assert df.select(text.code_text(F.col("v").cast("decimal(18,3)"))).first()[0] == "1"
    for code, number in {"132": 132, " 7 ": 7, "-1": -1, "1.000": 1, "2.7": 2, "1e2": 100, "x": None, "": None, None: None}.items():
        assert one(spark, text.code_int, code, "string") == number
    assert one(spark, text.code_int, 1.9999999, "double") == 2


def _python_week(d: dt.date) -> int:
    jan1 = dt.date(d.year, 1, 1)
    offset = (jan1.weekday() + 1) % 7  # days since Sunday
    return (d.timetuple().tm_yday - 1 + offset) // 7 + 1


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2045, 12, 31)), min_size=1, max_size=40))
def test_calendar_matches_python(spark, dates):
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    d = F.col("d")
    rows = df.select(
        "d", cal.week_of_year(d), cal.day_of_week(d), cal.month_of_quarter(d), cal.fiscal_quarter(d),
        cal.day_name(d), cal.month_name(d),
    ).collect()
    for r in rows:
        x = r[0]
        assert r[1] == _python_week(x)
        assert r[2] == (x.weekday() + 1) % 7
        assert r[3] == (x.month - 1) % 3 + 1
        assert r[4] == (x.month - 1) // 3 + 1
        assert r[5] == x.strftime("%A")
        assert r[6] == x.strftime("%B")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 99), st.integers(0, 99)), min_size=1, max_size=30))
def test_seconds_match_python(spark, parts):
    texts = [f"{h:02d}:{m:02d}:{s:02d}" for h, m, s in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clock.seconds_of_day(F.col("t"))).collect()]
    assert got == [h * 3600 + m * 60 + s for h, m, s in parts]

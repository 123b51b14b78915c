"""Independent SQL (DuckDB dialect) of the feed validations, for testing."""

_CLOCK = "'[0-9]+:[0-9]+:[0-9]+'"

TOTAL_AMOUNT_MISMATCH = """
SELECT 'green' AS feed,
  CAST(count(CASE WHEN ok THEN 1 END) AS BIGINT) AS checked_rows,
  CAST(count(CASE WHEN ok AND Total_amount <> parts THEN 1 END) AS BIGINT) AS mismatched_rows,
  CAST(count(CASE WHEN NOT ok THEN 1 END) AS BIGINT) AS unchecked_rows
FROM (
  SELECT Total_amount,
    Fare_amount + Extra + MTA_tax + Tip_amount + Tolls_amount + Improvement_surcharge
      + coalesce(Ehail_fee, 0) AS parts,
    coalesce(Total_amount IS NOT NULL AND Fare_amount IS NOT NULL AND Extra IS NOT NULL
      AND MTA_tax IS NOT NULL AND Tip_amount IS NOT NULL AND Tolls_amount IS NOT NULL
      AND Improvement_surcharge IS NOT NULL, false) AS ok
  FROM green_trips)
UNION ALL
SELECT 'yellow',
  CAST(count(CASE WHEN ok THEN 1 END) AS BIGINT),
  CAST(count(CASE WHEN ok AND total_amount <> parts THEN 1 END) AS BIGINT),
  CAST(count(CASE WHEN NOT ok THEN 1 END) AS BIGINT)
FROM (
  SELECT total_amount,
    fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge AS parts,
    coalesce(total_amount IS NOT NULL AND fare_amount IS NOT NULL AND extra IS NOT NULL
      AND mta_tax IS NOT NULL AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL
      AND improvement_surcharge IS NOT NULL, false) AS ok
  FROM yellow_trips)
"""

_SIDES = """
WITH sides AS (
  SELECT 'green' AS feed, 'pickup' AS side, PULocationID AS location_id, pickup_Borough AS borough,
    pickup_Zone AS zone FROM green_trips
  UNION ALL SELECT 'green', 'dropoff', DOLocationID, dropoff_Borough, dropoff_Zone FROM green_trips
  UNION ALL SELECT 'yellow', 'pickup', PULocationID, Borough_PU, Zone_PU FROM yellow_trips
  UNION ALL SELECT 'yellow', 'dropoff', DOLocationID, Borough_DO, Zone_DO FROM yellow_trips
)
"""

ZONE_LOOKUP_MISMATCH = _SIDES + """
SELECT s.feed, s.side, CAST(s.location_id AS INTEGER) AS location_id,
  CAST(count(*) AS BIGINT) AS mismatched_rows
FROM sides s LEFT JOIN taxi_zones z ON s.location_id = z.LocationID
WHERE z.LocationID IS NULL OR s.borough IS DISTINCT FROM z.Borough OR s.zone IS DISTINCT FROM z.Zone
GROUP BY 1, 2, 3
"""

ZONE_NAME_VARIANTS = _SIDES + """
SELECT CAST(location_id AS INTEGER) AS location_id,
  CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT location_id, borough, zone, count(*) AS n FROM sides
      WHERE location_id IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY 1 HAVING count(*) >= 2
"""


def _dups(feed: str, table: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, "
        "CAST(count(*) AS BIGINT) AS distinct_rows, "
        "CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_rows, "
        "CAST(count(CASE WHEN n > 1 THEN 1 END) AS BIGINT) AS groups_with_copies "
        f"FROM (SELECT count(*) AS n FROM {table} GROUP BY ALL_COLUMNS_{table})"
    )


def _null_profile(feed: str, table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{feed}' AS feed, '{c}' AS column_name, "
        f"CAST(count(*) - count(\"{c}\") AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows "
        f"FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


def duplicate_trip_rows(green_columns: list[str], yellow_columns: list[str]) -> str:
    g = _dups("green", "green_trips").replace("ALL_COLUMNS_green_trips", ", ".join(f'"{c}"' for c in green_columns))
    y = _dups("yellow", "yellow_trips").replace(
        "ALL_COLUMNS_yellow_trips", ", ".join(f'"{c}"' for c in yellow_columns)
    )
    return g + "\nUNION ALL\n" + y


def feed_null_profile(green_columns: list[str], yellow_columns: list[str]) -> str:
    return (
        _null_profile("green", "green_trips", green_columns)
        + "\nUNION ALL\n"
        + _null_profile("yellow", "yellow_trips", yellow_columns)
    )


NEGATIVE_AMOUNT_TRIPS = """
SELECT 'green' AS feed, CAST(year(Date) AS INTEGER) AS anno, CAST(month(Date) AS INTEGER) AS mese,
  CAST(count(*) AS BIGINT) AS negative_rows, CAST(sum(Total_amount) AS DOUBLE) AS negative_total
FROM green_trips WHERE Total_amount < 0 GROUP BY 1, 2, 3
UNION ALL
SELECT 'yellow', CAST(year(Date) AS INTEGER), CAST(month(Date) AS INTEGER),
  CAST(count(*) AS BIGINT), CAST(sum(total_amount) AS DOUBLE)
FROM yellow_trips WHERE total_amount < 0 GROUP BY 1, 2, 3
"""

TRIPS_OUTSIDE_DATE_RANGE = """
SELECT 'green' AS feed, CAST(year(Date) AS INTEGER) AS anno, CAST(count(*) AS BIGINT) AS out_rows
FROM green_trips WHERE Date IS NULL OR Date < DATE '2019-01-01' OR Date > DATE '2021-12-31' GROUP BY 1, 2
UNION ALL
SELECT 'yellow', CAST(year(Date) AS INTEGER), CAST(count(*) AS BIGINT)
FROM yellow_trips WHERE Date IS NULL OR Date < DATE '2019-01-01' OR Date > DATE '2021-12-31' GROUP BY 1, 2
"""


def _times(feed: str, table: str, side: str, col: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, '{side}' AS side, "
        f"CAST(count(*) - count({col}) AS BIGINT) AS null_rows, "
        f"CAST(count(CASE WHEN {col} IS NOT NULL AND NOT regexp_full_match(substr({col}, 1, 8), {_CLOCK}) "
        f"THEN 1 END) AS BIGINT) AS malformed_rows FROM {table}"
    )


MALFORMED_TIME_TRIPS = "\nUNION ALL\n".join(
    [
        _times("green", "green_trips", "pickup", "pickup_datetime"),
        _times("green", "green_trips", "dropoff", "dropoff_datetime"),
        _times("yellow", "yellow_trips", "pickup", "lpep_pickup_datetime"),
        _times("yellow", "yellow_trips", "dropoff", "lpep_dropoff_datetime"),
    ]
)

_EXPECTED_CALENDAR = [
    ("FiscalYear", "CAST(year(Date) AS INTEGER)"),
    ("FiscalQuarter", "CAST(quarter(Date) AS INTEGER)"),
    ("FiscalMonthNumber", "CAST(month(Date) AS INTEGER)"),
    ("FiscalMonthOfQuarter", "CAST((month(Date) - 1) % 3 + 1 AS INTEGER)"),
    ("DayOfWeek", "CAST(dayofweek(Date) AS INTEGER)"),
    ("FiscalMonthName", "strftime(Date, '%B')"),
    ("DayName", "strftime(Date, '%A')"),
    ("DayOfMonthNumber", "CAST(day(Date) AS INTEGER)"),
]

CALENDAR_MISMATCH = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(CASE WHEN {c} IS NULL OR {c} <> {e} THEN 1 END) AS BIGINT) "
    "AS mismatched_rows FROM yellow_trips WHERE Date IS NOT NULL"
    for c, e in _EXPECTED_CALENDAR
)


def _flags(feed: str, table: str, col: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, {col} AS raw_flag, "
        f"CASE WHEN {col} IS NULL THEN NULL WHEN lower({col}) IN ('y', 'yes', 'true', '1') THEN 'Y' ELSE 'N' END "
        f"AS flag, CAST(count(*) AS BIGINT) AS rows FROM {table} GROUP BY {col}"
    )


FLAG_VALUES_PROFILE = (
    _flags("green", "green_trips", "Store_and_fwd_flag")
    + "\nUNION ALL\n"
    + _flags("yellow", "yellow_trips", "store_and_fwd_flag")
)

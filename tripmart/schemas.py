"""Schemas of the raw feeds, the clean trip table and the star.

The raw feed schemas are the declared layouts of the two trip feeds.  The
clean trip layout is the 32-column hand-off shared by the clean and the reject
outputs.  Column names are kept as the warehouse defines them, since marts and
downstream users address columns by these names.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 3)
COORD = T.DecimalType(19, 16)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Green feed, 29 columns in file order.
GREEN_FIELDS: list[tuple[str, T.DataType]] = [
    ("vendorid", T.IntegerType()),
    ("pickup_datetime", T.StringType()),
    ("dropoff_datetime", T.StringType()),
    ("Store_and_fwd_flag", T.StringType()),
    ("rate_code", T.IntegerType()),
    ("Pickup_longitude", COORD),
    ("Pickup_latitude", COORD),
    ("Dropoff_longitude", COORD),
    ("Dropoff_latitude", COORD),
    ("Passenger_count", T.IntegerType()),
    ("Trip_distance", MONEY),
    ("Fare_amount", MONEY),
    ("Extra", MONEY),
    ("MTA_tax", MONEY),
    ("Tip_amount", MONEY),
    ("Tolls_amount", MONEY),
    ("Ehail_fee", MONEY),
    ("Improvement_surcharge", MONEY),
    ("Total_amount", MONEY),
    ("Payment_type", T.IntegerType()),
    ("Trip_type", T.IntegerType()),
    ("TaxiColor", T.StringType()),
    ("Date", T.DateType()),
    ("PULocationID", T.IntegerType()),
    ("pickup_Borough", T.StringType()),
    ("pickup_Zone", T.StringType()),
    ("DOLocationID", T.IntegerType()),
    ("dropoff_Borough", T.StringType()),
    ("dropoff_Zone", T.StringType()),
]
GREEN_SCHEMA = _struct(GREEN_FIELDS)

# Yellow feed, 39 columns in file order (drop-off lookup columns come first).
YELLOW_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", MONEY),
    ("lpep_pickup_datetime", T.StringType()),
    ("lpep_dropoff_datetime", T.StringType()),
    ("store_and_fwd_flag", T.StringType()),
    ("RatecodeID", T.IntegerType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("passenger_count", MONEY),
    ("trip_distance", MONEY),
    ("fare_amount", MONEY),
    ("extra", MONEY),
    ("mta_tax", MONEY),
    ("tip_amount", MONEY),
    ("tolls_amount", MONEY),
    ("improvement_surcharge", MONEY),
    ("total_amount", MONEY),
    ("payment_type", MONEY),
    ("trip_type", MONEY),
    ("LocationID_x", T.IntegerType()),
    ("Borough_DO", T.StringType()),
    ("Zone_DO", T.StringType()),
    ("service_zone_DO", T.StringType()),
    ("LocationID_y", T.IntegerType()),
    ("Borough_PU", T.StringType()),
    ("Zone_PU", T.StringType()),
    ("service_zone_PU", T.StringType()),
    ("Date", T.DateType()),
    ("FiscalYear", T.IntegerType()),
    ("FiscalQuarter", T.IntegerType()),
    ("FiscalMonthNumber", T.IntegerType()),
    ("FiscalMonthOfQuarter", T.IntegerType()),
    ("FiscalWeekOfYear", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("FiscalMonthName", T.StringType()),
    ("FiscalMonthYear", T.StringType()),
    ("FiscalQuarterYear", T.IntegerType()),
    ("DayOfMonthNumber", T.IntegerType()),
    ("DayName", T.StringType()),
    ("TaxiColor", T.StringType()),
]
YELLOW_SCHEMA = _struct(YELLOW_FIELDS)

ZONE_SCHEMA = _struct(
    [
        ("LocationID", T.IntegerType()),
        ("Borough", T.StringType()),
        ("Zone", T.StringType()),
        ("service_zone", T.StringType()),
    ]
)

# The clean / rejected trip layout, 32 columns in output order.
CLEAN_FIELDS: list[tuple[str, T.DataType]] = [
    ("Store_and_fwd_flag", T.StringType()),
    ("Passenger_count", T.IntegerType()),
    ("Trip_distance", T.DoubleType()),
    ("Fare_amount", T.DoubleType()),
    ("Extra", T.DoubleType()),
    ("MTA_tax", T.DoubleType()),
    ("Tip_amount", T.DoubleType()),
    ("Tolls_amount", T.DoubleType()),
    ("Improvement_surcharge", T.DoubleType()),
    ("Total_amount", T.DoubleType()),
    ("Payment_type", T.StringType()),
    ("Trip_type", T.StringType()),
    ("TaxiColor", T.StringType()),
    ("Date", T.DateType()),
    ("PU_location_ID", T.StringType()),
    ("PU_borough", T.StringType()),
    ("PU_zone", T.StringType()),
    ("DO_location_ID", T.StringType()),
    ("DO_borough", T.StringType()),
    ("DO_zone", T.StringType()),
    ("FiscalYear", T.IntegerType()),
    ("FiscalQuarter", T.IntegerType()),
    ("FiscalMonthNumber", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("DayName", T.StringType()),
    ("FiscalMonthName", T.StringType()),
    ("DayOfMonthNumber", T.IntegerType()),
    ("VendorID", T.IntegerType()),
    ("time_PU", T.StringType()),
    ("time_DO", T.StringType()),
    ("durata_viaggio_secondi", T.IntegerType()),
    ("durata_viaggio_minuti", T.DoubleType()),
]
CLEAN_SCHEMA = _struct(CLEAN_FIELDS)
CLEAN_COLUMNS = [n for n, _ in CLEAN_FIELDS]

# The 30-column conformed layout both feed branches are aligned to before the
# union: the two raw clock times first, then the first 28 clean columns.
CONFORMED_COLUMNS = ["PU_time", "DO_time"] + CLEAN_COLUMNS[:28]

# Monetary columns of the clean table and the number of decimals their
# hand-off mask keeps.
MONEY_MASK_DECIMALS = {
    "Trip_distance": 3,
    "Fare_amount": 2,
    "Extra": 2,
    "MTA_tax": 2,
    "Tip_amount": 3,
    "Tolls_amount": 3,
    "Improvement_surcharge": 2,
    "Total_amount": 3,
}

# Fact table layout.
FACT_KEYS = [
    "id_data",
    "fk_zona_pickup",
    "fk_zona_dropoff",
    "id_tempo_pickup",
    "id_tempo_dropoff",
    "id_taxi",
    "id_fornitore",
    "id_pagamento",
]
FACT_MEASURES = [
    "Passenger_count",
    "Trip_distance",
    "durata_viaggio_secondi",
    "durata_viaggio_minuti",
    "Fare_amount",
    "Tip_amount",
    "Tolls_amount",
    "Extra",
    "MTA_tax",
    "Improvement_surcharge",
    "Total_amount",
]
FACT_COLUMNS = ["id_corsa", "id_originale"] + FACT_KEYS + FACT_MEASURES

DIMENSION_NAMES = [
    "dim_data",
    "dim_zona_pickup",
    "dim_zona_dropoff",
    "dim_tempo_pickup",
    "dim_tempo_dropoff",
    "dim_taxi",
    "dim_pagamento",
    "dim_fornitore",
]
FACT_NAME = "fatt_corsa_taxi"

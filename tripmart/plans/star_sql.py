"""Independent SQL (DuckDB dialect) of the star dimensions, for testing.

Keys are dense 0-based ranks by natural key with NULLs first, the rule the
dimension builder uses, so the key columns can be compared too.
"""

from tripmart.plans.cleaning_sql import CLEAN_CTES

_CLOCK = "'[0-9]+:[0-9]+:[0-9]+'"


def _part(col: str, i: int) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_CLOCK}) THEN CAST(split_part({col}, ':', {i}) AS INTEGER) END"


def _day_part(h: str) -> str:
    return (
        f"CASE WHEN {h} BETWEEN 0 AND 5 THEN 'Notte' WHEN {h} BETWEEN 6 AND 11 THEN 'Mattina' "
        f"WHEN {h} BETWEEN 12 AND 17 THEN 'Pomeriggio' WHEN {h} BETWEEN 18 AND 23 THEN 'Sera' "
        "ELSE 'Sconosciuta' END"
    )


def _keyed(members: str, natural: list[str], key: str) -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in natural)
    return (
        f"SELECT *, CAST(row_number() OVER (ORDER BY {order}) - 1 AS BIGINT) AS {key} "
        f"FROM ({members})"
    )


DIM_DATA = CLEAN_CTES + _keyed("SELECT * FROM date_dim", ["data"], "id_data")


def _zone(prefix: str, key: str) -> str:
    members = (
        f"SELECT DISTINCT CAST({prefix}_location_ID AS INTEGER) AS location_id, {prefix}_borough AS borough, "
        f"{prefix}_zone AS zone FROM clean WHERE {prefix}_location_ID IS NOT NULL "
        f"AND {prefix}_borough IS NOT NULL AND {prefix}_zone IS NOT NULL"
    )
    return CLEAN_CTES + _keyed(members, ["location_id", "borough", "zone"], key)


DIM_ZONA_PICKUP = _zone("PU", "id_zona_pickup")
DIM_ZONA_DROPOFF = _zone("DO", "id_zona_dropoff")


def _time(col: str, h: str, m: str, part: str, key: str) -> str:
    members = (
        f"SELECT DISTINCT {h}, {m}, {_day_part(h)} AS {part} FROM "
        f"(SELECT {_part(col, 1)} AS {h}, {_part(col, 2)} AS {m} FROM clean)"
    )
    return CLEAN_CTES + _keyed(members, [h, m, part], key)


DIM_TEMPO_PICKUP = _time("time_PU", "ora_pu", "minuto_pu", "fascia_pu", "id_tempo_pickup")
DIM_TEMPO_DROPOFF = _time("time_DO", "ora_do", "minuto_do", "fascia_do", "id_tempo_dropoff")

DIM_TAXI = CLEAN_CTES + _keyed(
    "SELECT DISTINCT TaxiColor AS taxi_color, CAST(Trip_type AS INTEGER) AS trip_type FROM clean",
    ["taxi_color", "trip_type"],
    "id_taxi",
)

DIM_PAGAMENTO = CLEAN_CTES + _keyed(
    "SELECT DISTINCT CAST(Payment_type AS INTEGER) AS payment_type FROM clean", ["payment_type"], "id_pagamento"
)

DIM_FORNITORE = CLEAN_CTES + _keyed(
    "SELECT DISTINCT VendorID AS vendor_code FROM clean", ["vendor_code"], "id_fornitore"
)

"""DuckDB SQL of the refresh report: the row count of each output."""

from tripmart.plans import cleaning_sql, marts_sql
from tripmart.plans import star_sql as dimension_sql


def _body(sql: str) -> str:
    """The SELECT part of a constant that starts with the cleaning CTEs."""
    return sql.removeprefix(cleaning_sql.CLEAN_CTES)


_REFRESH_PARTS = [
    ("clean_trips", "SELECT * FROM clean"),
    ("rejected_trips", "SELECT * FROM rejects"),
    ("dim_data", _body(dimension_sql.DIM_DATA)),
    ("dim_zona_pickup", _body(dimension_sql.DIM_ZONA_PICKUP)),
    ("dim_zona_dropoff", _body(dimension_sql.DIM_ZONA_DROPOFF)),
    ("dim_tempo_pickup", _body(dimension_sql.DIM_TEMPO_PICKUP)),
    ("dim_tempo_dropoff", _body(dimension_sql.DIM_TEMPO_DROPOFF)),
    ("dim_taxi", _body(dimension_sql.DIM_TAXI)),
    ("dim_pagamento", _body(dimension_sql.DIM_PAGAMENTO)),
    ("dim_fornitore", _body(dimension_sql.DIM_FORNITORE)),
    ("fatt_corsa_taxi", "SELECT * FROM clean"),
    ("trips_by_month", _body(marts_sql.TRIPS_BY_MONTH)),
    ("avg_total_by_pickup_zone", _body(marts_sql.AVG_TOTAL_BY_PICKUP_ZONE)),
    ("avg_duration_by_color", _body(marts_sql.AVG_DURATION_BY_COLOR)),
    ("avg_tip_by_payment", _body(marts_sql.AVG_TIP_BY_PAYMENT)),
    ("trips_by_dropoff_borough", _body(marts_sql.TRIPS_BY_DROPOFF_BOROUGH)),
    ("trip_summary", _body(marts_sql.TRIP_SUMMARY)),
]

WAREHOUSE_REFRESH_SQL = cleaning_sql.CLEAN_CTES + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM ({body})"
    for name, body in _REFRESH_PARTS
)

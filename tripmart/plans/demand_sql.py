"""Independent SQL (DuckDB dialect) of the fleet, lateness, outlier and recovery jobs, for testing them."""

from tripmart.plans.cleaning_sql import CLEAN_COLUMN_LIST, CLEAN_CTES

# Counts the trips under way at each trip's start; a peak always begins with a start.
PEAK_TRIPS_UNDER_WAY = CLEAN_CTES + """
, spans AS (
  SELECT TaxiColor AS taxi_color, epoch(Date)::BIGINT + split_part(time_PU, ':', 1)::INT * 3600
    + split_part(time_PU, ':', 2)::INT * 60 + split_part(time_PU, ':', 3)::INT AS a,
    ((durata_viaggio_secondi % 86400) + 86400) % 86400 AS lasts
  FROM clean WHERE Date IS NOT NULL
), moments AS (
  SELECT DISTINCT taxi_color, a AS t FROM spans WHERE lasts > 0
  UNION
  SELECT DISTINCT taxi_color, (floor((a + lasts) / 86400) * 86400)::BIGINT FROM spans
  WHERE floor((a + lasts - 1) / 86400) > floor(a / 86400) AND (a + lasts) % 86400 > 0
), counted AS (
  SELECT m.taxi_color, m.t, count(*) AS n FROM moments m JOIN spans x
  ON x.taxi_color IS NOT DISTINCT FROM m.taxi_color AND x.a <= m.t AND m.t < x.a + x.lasts
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY taxi_color, floor(t / 86400) ORDER BY n DESC, t) AS place FROM counted
)
SELECT make_timestamp(t * 1000000)::DATE AS data, taxi_color, n AS max_corse,
  strftime(make_timestamp(t * 1000000), '%H:%M:%S') AS ora_massimo
FROM ranked WHERE place = 1
"""

LATE_ARRIVALS = """
WITH days AS (
  SELECT feed, received_on, max(trip_date) FILTER (trip_date <= received_on) AS newest FROM feed_arrivals GROUP BY ALL
), late AS (
  SELECT a.*, CASE WHEN trip_date IS NOT NULL THEN greatest(0, coalesce(
    (SELECT max(newest) FROM days d WHERE d.feed = a.feed AND d.received_on < a.received_on) - trip_date, 0)) END AS behind
  FROM feed_arrivals a
)
SELECT feed, year(received_on)::INT AS anno, month(received_on)::INT AS mese, count(*) AS received_rows,
  count(*) FILTER (trip_date IS NULL) AS undated_rows, count(*) FILTER (behind > 7) AS late_rows,
  quantile_disc(behind, 0.99)::INT AS days_for_99, max(behind)::INT AS max_days_late
FROM late GROUP BY ALL
"""

FARE_OUTLIERS = CLEAN_CTES + """
, exact AS (
  SELECT *, Trip_distance::DECIMAL(18,3) AS d, Total_amount::DECIMAL(18,3) AS t FROM clean
), quartiles AS (
  SELECT PU_location_ID AS place, quantile_disc(d, 0.25) AS d1, quantile_disc(d, 0.75) AS d3,
    quantile_disc(t, 0.25) AS t1, quantile_disc(t, 0.75) AS t3 FROM exact GROUP BY ALL
), ranged AS (
  SELECT e.*, d1 - 3 * (d3 - d1) AS dl, d3 + 3 * (d3 - d1) AS dh, t1 - 3 * (t3 - t1) AS tl, t3 + 3 * (t3 - t1) AS th
  FROM exact e JOIN quartiles q ON e.PU_location_ID IS NOT DISTINCT FROM q.place
), judged AS (
  SELECT *, coalesce(d < dl OR d > dh, false) AS distance_outlier, coalesce(t < tl OR t > th, false) AS total_outlier FROM ranged
)
SELECT TaxiColor, Date, time_PU, PU_location_ID, Trip_distance, Total_amount, dl::DOUBLE, dh::DOUBLE, tl::DOUBLE, th::DOUBLE,
  distance_outlier, total_outlier
FROM judged WHERE distance_outlier OR total_outlier
"""

# The dropped rows of the cleaning, completed on each side.
RECOVERED_TRIPS = CLEAN_CTES + f"""
, completed AS (
  SELECT r.* REPLACE (
    coalesce(PU_borough, p.Borough) AS PU_borough, coalesce(PU_zone, p.Zone) AS PU_zone,
    coalesce(DO_borough, d.Borough) AS DO_borough, coalesce(DO_zone, d.Zone) AS DO_zone)
  FROM routed r LEFT JOIN taxi_zones p ON r.PU_location_ID = p.LocationID::VARCHAR
  LEFT JOIN taxi_zones d ON r.DO_location_ID = d.LocationID::VARCHAR
  WHERE r.PU_borough IS NULL OR r.DO_borough IS NULL
)
SELECT {CLEAN_COLUMN_LIST} FROM completed
WHERE PU_borough IS NOT NULL AND DO_borough IS NOT NULL AND durata_viaggio_secondi <> 0
"""

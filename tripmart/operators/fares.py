"""What a trip usually costs, learned from earlier trips.

A fare is a fixed part, a price per mile and a price per minute.  The three are
fitted for each taxi colour by least squares over ordinary trips, first over
all of them and then over those near the first fit.  The sums behind a fit are
plain aggregates, so learning takes two passes and shuffles a row per task and colour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import wrapped_seconds

# Ordinary trips: these distances in miles, minutes and fares.  Others teach nothing, and
# a distance or duration outside is taken as unknown when a fare is judged.
MILES = (0.01, 100.0)
MINUTES = (0.5, 240.0)
FARES = (0.01, 1000.0)
# The second fit leaves out fares further from the first than this share of it.
NEAR = 0.5
RATES = ["_fixed", "_per_mile", "_per_minute", "_usual_miles", "_usual_minutes"]
RATES_SCHEMA = "TaxiColor string, _all boolean, " + ", ".join(f"{r} double" for r in RATES)


def _within(value: Column, ends: tuple[float, float]) -> Column:
    return F.when(value.between(*ends), value)


def _measured(trips: DataFrame) -> DataFrame:
    """Adds ``_miles`` and ``_minutes``, NULL where they are not those of an ordinary trip."""
    minutes = wrapped_seconds(F.col("durata_viaggio_secondi")) / 60
    return trips.withColumns({"_miles": _within(F.col("Trip_distance"), MILES), "_minutes": _within(minutes, MINUTES)})


def _fare() -> Column:
    return F.col("_fixed") + F.col("_per_mile") * F.col("_miles") + F.col("_per_minute") * F.col("_minutes")


def _fit(trips: DataFrame) -> DataFrame:
    """Rates per ``TaxiColor`` and, with ``_all`` set, over all colours."""
    x, z, y = "_miles", "_minutes", "Fare_amount"
    sums = trips.cube("TaxiColor").agg(
        F.grouping("TaxiColor").cast("boolean").alias("_all"),
        *[F.avg(c).alias(f"m{n}") for n, c in zip("xzy", (x, z, y))],
        *[F.covar_pop(a, b).alias(n) for n, a, b in (("xx", x, x), ("zz", z, z), ("xz", x, z), ("xy", x, y), ("zy", z, y))],
    )
    # Where distance and duration don't vary apart from each other, the mean fare is all there is to learn.
    spread = F.expr("xx * zz - xz * xz")
    usable = spread > 1e-6 * F.expr("xx * zz")
    rate = lambda numerator: F.when(usable, F.expr(numerator) / spread).otherwise(0.0)
    rates = sums.withColumns({"_per_mile": rate("xy * zz - zy * xz"), "_per_minute": rate("zy * xx - xy * xz")})
    fixed = F.expr("my - _per_mile * mx - _per_minute * mz")
    named = {"_fixed": fixed, "_per_mile": "_per_mile", "_per_minute": "_per_minute", "_usual_miles": "mx", "_usual_minutes": "mz"}
    # Sums of fractions depend on their order; rounded rates don't.
    rounded = [F.round(c, 6).alias(n) for n, c in named.items()]
    # One row per colour.
    return sums.sparkSession.createDataFrame(rates.select("TaxiColor", "_all", *rounded).collect(), RATES_SCHEMA)


def _with_rates(trips: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds the rates of each trip's colour, or those of all colours where its own has none."""
    own = rates.where(~F.col("_all")).select(F.col("TaxiColor").alias("_color"), F.struct(*RATES).alias("_own"))
    common = rates.where("_all").select(F.struct(*RATES).alias("_common"))
    joined = trips.join(F.broadcast(own), F.col("TaxiColor") == F.col("_color"), "left").join(F.broadcast(common), how="left")
    return joined.withColumns({r: F.coalesce(f"_own.{r}", f"_common.{r}") for r in RATES}).drop("_own", "_common", "_color")


def learn_rates(trips: DataFrame) -> DataFrame:
    """The rates of each taxi colour, a row each, from clean trips; none if there are no ordinary trips."""
    ordinary = _measured(trips).where(F.col("_miles").isNotNull() & F.col("_minutes").isNotNull() & F.col("Fare_amount").between(*FARES))
    near = F.abs(F.col("Fare_amount") - _fare()) <= NEAR * F.abs(_fare())
    return _fit(_with_rates(ordinary, _fit(ordinary)).where(near).select(*ordinary.columns))


def with_expected_fare(trips: DataFrame, rates: DataFrame, name: str = "tariffa_attesa") -> DataFrame:
    """Adds the fare to be expected from a trip's colour, distance and duration.

    A distance or duration that is missing or absurd counts as the usual one.
    Without any rates the expected fare is 0.  No amount of the trip itself has a part in it.
    """
    judged = _with_rates(_measured(trips), rates).withColumns(
        {"_miles": F.coalesce("_miles", "_usual_miles"), "_minutes": F.coalesce("_minutes", "_usual_minutes")}
    )
    return judged.select(*trips.columns, F.coalesce(F.round(_fare(), 2), F.lit(0.0)).alias(name))

"""Forecast track popularity from each track's daily history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.analytics.summaries import daily_popularity
from tracklake.functions.days import to_epoch_day
from tracklake.schemas import DAY

HALF_LIFE_DAYS = 14
# L2 penalty: halves a slope fitted on three consecutive days, but has little effect on a week.
SLOPE_PENALTY = 2.0


def forecast_popularity(
    silver: DataFrame, last_day: str, days_ahead: int = 3
) -> DataFrame:
    """Forecast each track's popularity ``days_ahead`` days after the ``last_day`` cutoff.

    Extrapolates from the latest value using a linear trend, fitted per track by recency-weighted
    ridge regression. The fit needs only sums, so it runs as a plain aggregation.
    """
    history = (
        daily_popularity(silver.filter(F.col(DAY) <= last_day))
        .withColumn("day", to_epoch_day() - to_epoch_day(F.lit(last_day)))
        .withColumn("weight", F.expr(f"pow(2, day / {HALF_LIFE_DAYS})"))
    )
    slope = _co_moment("day", "popularity") / (_co_moment("day", "day") + SLOPE_PENALTY)
    trends = history.groupBy("id_track").agg(
        F.expr("max_by(popularity, day) AS last_popularity"),
        F.expr(f"{days_ahead} - max(day) AS days_to_go"),
        slope.alias("slope"),
    )
    forecast_expr = "last_popularity + coalesce(slope, 0) * days_to_go"
    return trends.selectExpr(
        "id_track",
        "last_popularity",
        f"least(greatest({forecast_expr}, 0D), 100D) AS forecast",
    )


def _co_moment(x: str, y: str) -> Column:
    """Return an aggregate for the weighted co-moment (unnormalized covariance) of two columns."""
    return F.expr(
        f"sum(weight * {x} * {y}) - try_divide(sum(weight * {x}) * sum(weight * {y}), sum(weight))"
    )

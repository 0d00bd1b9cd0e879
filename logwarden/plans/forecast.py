"""Day-ahead forecast of hourly request counts for the most requested pages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, pmod, zeroifnull

from logwarden.functions.frames import empty, literal_rows, union_by_name
from logwarden.functions.times import DAY, HOUR, floor_to
from logwarden.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    save,
)
from logwarden.sources.tables import Source, read_page_views

log = logging.getLogger(__name__)

FORECAST_PAGES = 10
VALIDATION_DAYS = 3

# After this many days without a request, a page is treated as inactive and no longer zero-filled.
INACTIVITY_DAYS = 7

# Integer weight for a count that is ``days_back`` days old. Halves after a week; never reaches zero.
RECENCY_WEIGHT = "ceil(7000 / (days_back + 7))"

# A day is valid if it contains at least 1 / VALID_DAY_DIVISOR of all requests.
VALID_DAY_DIVISOR = 100

# Forecast methods over counts lagged by ``days_back`` and ``hours_off`` hours from the target hour.
# Medians are robust to short spikes that the previous-day baseline would repeat.
BASELINE = "day_before"
METHODS = {
    "median_of_nearby_hours": f"percentile(cnt, 0.5, {RECENCY_WEIGHT})",
    "median_of_same_hour": f"percentile(cnt, 0.5, {RECENCY_WEIGHT}) FILTER (WHERE hours_off = 0)",
    BASELINE: "double(max(cnt) FILTER (WHERE hours_off = 0 AND days_back = 1))",
}

FORECAST_SCHEMA = "url string, hour_start bigint, actual bigint, forecast double"
ERRORS_SCHEMA = "test_day_start bigint, method string, forecast_error double, day_before_error double"


def page_traffic_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    trial_days: int = VALIDATION_DAYS,
) -> DataFrame:
    """Forecast the last day's hourly traffic for the top ten pages, using all earlier days.

    Recent days are weighted more heavily. Selects the method with the lowest backtest error over
    the preceding ``trial_days`` days. Writes its absolute error on the last day to ``errors``,
    alongside that of the previous-day baseline.
    """
    views = read_page_views(spark, source)
    test_day = _find_last_valid_day(views)
    top_urls = (
        []
        if test_day is None
        else _get_top_urls(views.filter(col("timest") < test_day))
    )
    if not top_urls:
        return empty(spark, FORECAST_SCHEMA)
    is_test_day = f"hour_start >= {test_day}"
    forecasts, errors = materialize_with_metrics(
        _compute_forecasts(
            _hourly_counts(views, top_urls, test_day), test_day, trial_days
        ),
        **{
            f"{split}_{method}": expr(
                f"sum(IF({predicate}, abs({method} - actual), 0))"
            )
            for split, predicate in (
                ("trial", f"NOT {is_test_day}"),
                ("test", is_test_day),
            )
            for method in METHODS
        },
    )
    best_method = min(METHODS, key=lambda method: errors[f"trial_{method}"])
    report = {
        "test_day_start": test_day,
        "method": best_method,
        "forecast_error": errors[f"test_{best_method}"],
        "day_before_error": errors[f"test_{BASELINE}"],
    }
    log.info("page traffic forecast: %s", report)
    save(
        literal_rows(spark, [report], ERRORS_SCHEMA),
        f"{resolve_output_folder(spark, output)}/errors",
    )
    return forecasts.filter(is_test_day).selectExpr(
        "url", "hour_start", "actual", f"{best_method} AS forecast"
    )


def _find_last_valid_day(views: DataFrame) -> int | None:
    """Return the last valid day, ignoring clock-skew outliers. Only the top 100 days can qualify."""
    daily_counts = views.groupBy(floor_to("timest", DAY).alias("day")).count()
    counts_with_total = daily_counts.rollup("day").agg(F.sum("count").alias("cnt"))
    top_rows = counts_with_total.orderBy(desc("cnt")).take(VALID_DAY_DIVISOR + 1)
    valid_days = [
        row.day for row in top_rows if row.cnt * VALID_DAY_DIVISOR >= top_rows[0].cnt
    ]
    return max((day for day in valid_days if day is not None), default=None)


def _get_top_urls(views: DataFrame) -> list[str]:
    ranked = views.groupBy("url").count().orderBy(desc("count"), "url")
    return [row.url for row in ranked.take(FORECAST_PAGES)]


def _hourly_counts(views: DataFrame, urls: list[str], test_day: int) -> DataFrame:
    """Count hourly views per page through the test day, zero-filling while the page is active."""
    observed_counts = materialize(
        views.filter(col("url").isin(urls) & (col("timest") < test_day + DAY))
        .groupBy("url", floor_to("timest", HOUR).alias("hour"))
        .agg(count("*").alias("cnt"))
    )
    active_days = observed_counts.select(
        "url", floor_to("hour", DAY).alias("day")
    ).distinct()
    active_hours_expr = f"explode(sequence(day, day + {(INACTIVITY_DAYS + 1) * DAY - 1}, {HOUR}L)) AS hour"
    return (
        union_by_name(
            active_days, active_days.withColumn("day", lit(test_day)).distinct()
        )
        .selectExpr("url", active_hours_expr, "0L AS cnt")
        .filter(col("hour") < test_day + DAY)
        .unionByName(observed_counts)
        .groupBy("url", "hour")
        .agg(F.sum("cnt").alias("cnt"))
    )


def _compute_forecasts(counts: DataFrame, test_day: int, trial_days: int) -> DataFrame:
    """Compute each method's forecast for the validation days and the test day.

    Each hourly count is exploded into one row per target hour that it contributes to.
    """
    target_days = lit(
        [test_day - day_offset * DAY for day_offset in range(trial_days + 1)]
    )
    shifted_hour = expr(f"hour + hours_off * {HOUR}L")
    return (
        counts.withColumn("day", explode(target_days))
        .withColumn("hours_off", explode(lit([-1, 0, 1])))
        .withColumn("hour_start", col("day") + pmod(shifted_hour, lit(DAY)))
        .withColumns(
            {
                "days_back": (col("hour_start") - shifted_hour) / DAY,
                "actual": expr("IF(hour = hour_start, cnt, NULL)"),
            }
        )
        .filter("hour = hour_start OR (hour < day AND days_back > 0)")
        .withColumn("cnt", expr("IF(hour < day, cnt, NULL)"))
        .groupBy("url", "hour_start")
        .agg(
            F.max("actual").alias("actual"),
            *[
                zeroifnull(expr(expression)).alias(method)
                for method, expression in METHODS.items()
            ],
        )
    )

"""Forecast an account's monthly spending.

A forecast is a weighted average of the series' monthly median, which is robust to one-off large purchases, and its
mean over the last three months, which tracks changes in spending habits. The weight is selected by backtesting.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.dates import month_start
from bookfeed.functions.numbers import sum_money
from bookfeed.operators.feed import ACCOUNT_CURRENCY_KEYS
from bookfeed.sinks.run import Run
from bookfeed.storage import materialize

HORIZON_MONTHS = 3
MIN_ACTIVE_MONTHS = 3
RECENT_MONTHS = 3
BACKTEST_ORIGINS = 9
RECENT_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def _build_forecast_cases(movements: DataFrame, first_month: date) -> DataFrame:
    """Return one row per series, forecast ``origin`` and month ``ahead``, with features as of the origin.

    Months are relative to ``first_month``. Origin 0 is the live forecast; the others are backtests whose
    horizons end before it.
    """
    month = (
        F.months_between(month_start(F.col("completed_at")), F.lit(first_month))
        .cast("int")
        .alias("month")
    )
    monthly = (
        movements.filter(F.col("amount") < 0)
        .groupBy(*ACCOUNT_CURRENCY_KEYS, month)
        .agg(sum_money(F.abs("amount")).alias("outflow"))
    )
    origins = [0, *range(-HORIZON_MONTHS, -HORIZON_MONTHS - BACKTEST_ORIGINS, -1)]
    offset = F.col("month") - F.col("origin")

    def outflow_when(condition: Column) -> Column:
        return F.when(condition, F.col("outflow"))

    # A series has one row per month, so groups are small enough for an exact median.
    series = monthly.withColumn("origin", F.explode(F.lit(origins))).groupBy(
        *ACCOUNT_CURRENCY_KEYS, "origin"
    )
    series = series.agg(
        F.count(outflow_when(offset < 0)).alias("active_months"),
        F.avg(outflow_when(offset < 0)).cast("double").alias("mean"),
        F.median(outflow_when(offset < 0)).alias("median"),
        (
            sum_money(outflow_when(offset.between(-RECENT_MONTHS, -1))).cast("double")
            / RECENT_MONTHS
        ).alias("recent"),
        F.max(outflow_when(offset == -1)).cast("double").alias("last"),
        F.array(
            *(sum_money(outflow_when(offset == step)) for step in range(HORIZON_MONTHS))
        ).alias("actuals"),
    )
    active_series = series.filter(
        (F.col("active_months") >= MIN_ACTIVE_MONTHS) & F.isnotnull("last")
    )
    return active_series.select(
        "*", F.posexplode("actuals").alias("ahead", "actual")
    ).drop("actuals")


def _blend_forecast(recent_weight: float) -> Column:
    return F.col("median") * (1 - recent_weight) + F.col("recent") * recent_weight


def _mean_scaled_error(forecast: Column) -> Column:
    """Average the absolute errors scaled by each series' monthly mean. Decimals make the sum order-independent."""
    error = F.abs(forecast - F.col("actual")) / F.col("mean")
    return F.avg(error.cast("decimal(28,6)")).cast("double")


def run_forecast(movements: DataFrame, first_month: date, run: Run) -> DataFrame:
    """Forecast spending from ``first_month`` on for every account and currency active in the preceding month.

    Only earlier movements are used for fitting; later ones populate ``actual``. Stores a ``report`` with the
    selected weight, its error, and the error of a naive baseline that repeats the last month.
    """
    cases = materialize(_build_forecast_cases(movements, first_month))
    backtest_cases = cases.filter("origin < 0")
    live_cases = cases.filter("origin = 0")
    errors = backtest_cases.agg(
        *(
            F.zeroifnull(_mean_scaled_error(_blend_forecast(weight)))
            for weight in RECENT_WEIGHTS
        )
    ).first()
    _, best_weight = min(zip(errors, RECENT_WEIGHTS))

    report = live_cases.agg(
        F.count("*").alias("forecasts"),
        F.lit(best_weight).alias("recent_weight"),
        _mean_scaled_error(_blend_forecast(best_weight)).alias("error"),
        _mean_scaled_error(F.col("last")).alias("baseline_error"),
    )
    run.report(report)
    month = F.add_months(F.lit(first_month), "ahead")
    return live_cases.select(
        *ACCOUNT_CURRENCY_KEYS,
        month.alias("month_start"),
        "actual",
        _blend_forecast(best_weight).alias("forecast")
    )

"""Forecast each app's spans per minute from the previous two minutes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    lit,
    unix_millis,
    var_pop,
    zeroifnull,
)

from spanloom.functions.time import DAY_MS, MINUTE_MS, floor_to
from spanloom.operators.skew import lookup_join
from spanloom.sources.scratch import materialize_with_metrics
from spanloom.sources.sinks import write_table

COEFFICIENTS = "load_coefficients"


def build_load_history(spans: DataFrame) -> DataFrame:
    """Count ``spans`` per app and minute of append time, with lags ``one_ago`` and ``two_ago``.

    The series has no gaps and runs from the log's third minute to one minute past its last.
    ``spans`` is null for that extra minute.
    """
    minute_ms = floor_to(unix_millis("append_time"), MINUTE_MS).alias("minute_ms")
    counts, bounds = materialize_with_metrics(
        spans.groupBy("app_name", minute_ms).count(),
        first=zeroifnull(F.min("minute_ms")),
        last=zeroifnull(F.max("minute_ms")),
    )
    start_ms = bounds["first"] + 2 * MINUTE_MS
    last_ms = bounds["last"]
    forecast_ms = max(last_ms + MINUTE_MS, start_ms)

    # Explode into days first and then into minutes, so that no row holds a large array.
    minute_grid = (
        counts.select("app_name")
        .distinct()
        .selectExpr(
            "*", f"explode(sequence({start_ms}L, {forecast_ms}L, {DAY_MS})) AS day_ms"
        )
        .selectExpr(
            "app_name",
            f"explode(sequence(day_ms, least(day_ms + {DAY_MS - 1}, {forecast_ms}L), {MINUTE_MS}))"
            " AS minute_ms",
            "0 AS age",
            "0L AS count",
        )
    )
    lagged_counts = counts.selectExpr("*", "explode(array(0, 1, 2)) AS age").withColumn(
        "minute_ms", col("minute_ms") + col("age") * MINUTE_MS
    )
    return (
        minute_grid.unionByName(lagged_counts)
        .filter(
            col("minute_ms").between(start_ms, forecast_ms) & lit(start_ms <= last_ms)
        )
        .groupBy("app_name", "minute_ms")
        .agg(
            expr(
                f"if(minute_ms > {last_ms}L, NULL, sum(if(age = 0, count, 0))) AS spans"
            ),
            expr("sum(if(age = 1, count, 0)) AS one_ago"),
            expr("sum(if(age = 2, count, 0)) AS two_ago"),
        )
    )


def fit_coefficients(history: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit the ridge regression ``spans = a + b * one_ago + c * two_ago`` for each app.

    ``penalty`` applies to b and c only. Centring reduces the fit to a 2x2 linear system, which a
    single aggregation solves for all apps.
    """
    n = count("*")
    s11 = n * var_pop("one_ago") + penalty
    s22 = n * var_pop("two_ago") + penalty
    s12 = n * covar_pop("one_ago", "two_ago")
    s1y = n * covar_pop("one_ago", "spans")
    s2y = n * covar_pop("two_ago", "spans")
    determinant = s11 * s22 - s12 * s12
    b = (s22 * s1y - s12 * s2y) / determinant
    c = (s11 * s2y - s12 * s1y) / determinant
    a = avg("spans") - b * avg("one_ago") - c * avg("two_ago")
    observed = history.filter("spans IS NOT NULL")
    return observed.groupBy("app_name").agg(a.alias("a"), b.alias("b"), c.alias("c"))


def predict(history: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Return the ``predicted`` span count for each minute from :func:`build_load_history`."""
    return lookup_join(
        history, coefficients, ["app_name"], spread_by=["minute_ms"]
    ).selectExpr(
        "app_name", "minute_ms", "spans", "a + b * one_ago + c * two_ago AS predicted"
    )


def fit_and_predict(spans: DataFrame, output: str) -> DataFrame:
    """Fit on ``spans``, write ``load_coefficients``, and predict up to one minute ahead."""
    history = build_load_history(spans)
    return predict(
        history, write_table(fit_coefficients(history), f"{output}/{COEFFICIENTS}")
    )

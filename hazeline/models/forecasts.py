"""One-week-ahead forecasts of a county's mean AQI and its risk of an unhealthy reading.

`build_weekly_history` computes features for each county at the end of each week, using only that
week and earlier ones. The models use each row to predict the following week.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.defaults import UNHEALTHY_AQI_THRESHOLD
from hazeline.functions.calendar import utc_date, week_start
from hazeline.models.features import (
    from_log,
    on_scale,
    to_log,
    training_set,
    with_vector,
)
from hazeline.operators.filters import drop_null_rows
from hazeline.runtime.lineage import materialize
from hazeline.sources.versions import publish

# Backtests train on the weeks that end before this Sunday and test on those that start on or after it.
BACKTEST_FROM = date(2020, 7, 5)

# Rolling average windows as (first week, last week) offsets from the week just ended. The last one
# is centered on the forecast week one year earlier.
LOOKBACKS = {
    "week_before": (-1, -1),
    "last_month": (-3, 0),
    "last_quarter": (-12, 0),
    "last_season": (-54, -48),
}
LEVELS = ("late_mean", "peak", *LOOKBACKS, "all_time")

# Cap on the weekly reading count; more readings barely raise the chance of observing an unhealthy hour.
DENSE_WEEK_READINGS = 100


def build_weekly_history(readings: DataFrame) -> DataFrame:
    """Return one feature row per county and week with readings, with the following Sunday as `week_start`.

    `previous_aqi` is the mean of the week just ended. `actual_aqi` and `unhealthy` are the
    labels for the forecast week, null if it has no readings.
    """
    aqi = on_scale(F.col("aqi"))
    recency_weight = F.pow(2, F.dayofweek(utc_date()))
    weekly_stats = (
        drop_null_rows(readings)
        .groupBy("county", week_start().alias("ended"))
        .agg(
            (F.sum("aqi") / F.count("*")).alias("previous_aqi"),
            F.avg(aqi).alias("mean"),
            (F.sum(aqi * recency_weight) / F.sum(recency_weight)).alias("late_mean"),
            F.max(aqi).alias("peak"),
            F.log(F.least(F.count("*"), F.lit(DENSE_WEEK_READINGS))).alias("density"),
        )
    )
    county_window = Window.partitionBy("county").orderBy("day")

    def rolling_mean(first_day: int, last_day: int) -> Column:
        return F.coalesce(
            from_log(
                F.avg("log_mean").over(county_window.rangeBetween(first_day, last_day))
            ),
            F.col("mean"),
        )

    def next_week_value(name: str) -> Column:
        return F.when(
            F.lead("day").over(county_window) == F.col("day") + 7,
            F.lead(name).over(county_window),
        )

    return (
        weekly_stats.withColumns(
            {"day": F.unix_date("ended"), "log_mean": to_log(F.col("mean"))}
        )
        .withColumns(
            {
                "week_start": F.date_add("ended", 7),
                **{
                    name: rolling_mean(7 * first, 7 * last)
                    for name, (first, last) in LOOKBACKS.items()
                },
                "all_time": rolling_mean(Window.unboundedPreceding, 0),
                "actual_aqi": next_week_value("previous_aqi"),
                "unhealthy": next_week_value("peak") > UNHEALTHY_AQI_THRESHOLD,
            }
        )
        .drop("ended", "day", "log_mean")
    )


def fit_forecast(history: DataFrame) -> LinearRegressionModel:
    """Regress the weekly change in mean AQI on each level's difference from the current mean, in one pass."""
    features = _forecast_features()
    examples = history.where(F.col("actual_aqi").isNotNull()).withColumns(
        {
            "features": F.array(*features),
            "label": on_scale(F.col("actual_aqi")) - F.col("mean"),
        }
    )
    regression = LinearRegression(solver="normal", regParam=0.01)
    return regression.fit(
        training_set(examples, len(features), prior_labels=[-1.0, 1.0])
    )


def predict_aqi(history: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add `predicted_aqi`, the expected mean for the week starting on `week_start`."""
    scored = model.transform(
        with_vector(history.withColumn("features", F.array(*_forecast_features())))
    )
    return scored.select(
        *history.columns,
        on_scale(F.col("mean") + F.col("prediction")).alias("predicted_aqi"),
    )


def fit_risk(history: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression for unhealthy readings from how close a county's levels are to the threshold."""
    features = _risk_features()
    examples = history.where(F.col("unhealthy").isNotNull()).withColumns(
        {"features": F.array(*features), "label": F.col("unhealthy").cast("double")}
    )
    regression = LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-4)
    return regression.fit(
        training_set(examples, len(features), prior_labels=[0.0, 1.0])
    )


def predict_risk(history: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add `risk`, the probability of an unhealthy reading in the week starting on `week_start`."""
    scored = model.transform(
        with_vector(history.withColumn("features", F.array(*_risk_features())))
    )
    return scored.select(
        *history.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def backtest_forecast(
    readings: DataFrame, output: str, test_from: date = BACKTEST_FROM
) -> DataFrame:
    """Fit the forecast model on the training weeks, save it as `model`, then reload it and score the test weeks."""
    train_df, test_df = _split(readings, test_from)
    with publish(readings.sparkSession, output) as version:
        fit_forecast(train_df).save(version.folder("model"))
    scored = predict_aqi(test_df, LinearRegressionModel.load(version.folder("model")))
    return scored.select(
        "county", "week_start", "previous_aqi", "actual_aqi", "predicted_aqi"
    )


def backtest_risk(
    readings: DataFrame, output: str, test_from: date = BACKTEST_FROM
) -> DataFrame:
    """Fit the risk model on the training weeks, save it as `model`, then reload it and score the test weeks."""
    train_df, test_df = _split(readings, test_from)
    with publish(readings.sparkSession, output) as version:
        fit_risk(train_df).save(version.folder("model"))
    scored = predict_risk(
        test_df, LogisticRegressionModel.load(version.folder("model"))
    )
    return scored.select("county", "week_start", "unhealthy", "risk")


def _split(readings: DataFrame, test_from: date) -> tuple[DataFrame, DataFrame]:
    """Split labeled rows into training weeks that end before `test_from` and test weeks that start on or after it."""
    labeled = materialize(
        build_weekly_history(readings).where(F.col("actual_aqi").isNotNull())
    )
    return labeled.where(F.date_add("week_start", 7) <= test_from), labeled.where(
        F.col("week_start") >= test_from
    )


def _forecast_features() -> list[Column]:
    return [F.col(name) - F.col("mean") for name in LEVELS]


def _risk_features() -> list[Column]:
    # The levels are correlated. Subtracting the mean decorrelates them, so the fit converges in fewer passes.
    log_mean = to_log(F.col("mean"))
    return [
        log_mean - to_log(F.lit(UNHEALTHY_AQI_THRESHOLD)),
        *(to_log(F.col(name)) - log_mean for name in LEVELS),
        F.col("density"),
    ]

"""Least-squares models fitted from moments aggregated in Spark, without collecting input rows to the driver."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewell.functions.numbers import finite_or_null
from tidewell.functions.times import (
    HOUR,
    bin_time,
    timestamp_lit,
    to_micros,
    micros_between,
    shift,
)


def fit_linear_trends(
    points: DataFrame,
    keys: Sequence[str],
    now: datetime,
    horizon: timedelta,
    min_span: timedelta,
) -> DataFrame:
    """Return the slope, current level and forecast at ``horizon`` for each series spanning at least ``min_span``."""
    hours = micros_between(timestamp_lit(now), "time") / to_micros(HOUR)
    slope = F.regr_slope("value", hours)
    intercept = F.regr_intercept("value", hours)
    residual_variance = F.var_pop("value") - slope * F.covar_pop("value", hours)
    # For a perfect fit the residual variance is only floating-point error, which the square root would amplify.
    rmse = F.when(residual_variance < F.var_pop("value") * 2e-15, 0.0).otherwise(
        F.sqrt(residual_variance)
    )
    return (
        points.groupBy(*keys)
        .agg(
            F.count("*").alias("value_count"),
            slope.alias("slope_per_hour"),
            intercept.alias("level_now"),
            (intercept + slope * (horizon / HOUR)).alias("forecast"),
            rmse.alias("rmse"),
            micros_between(F.min("time"), F.max("time")).alias("span"),
        )
        .filter(F.col("span") >= to_micros(min_span))
        .drop("span")
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], target: str
    ) -> "LinearModel | None":
        """Fit by least squares, or return None without usable samples. Collinear features share their weight."""
        columns = [*features, target]
        covariances = [
            F.covar_pop(feature, column) for feature in features for column in columns
        ]
        moments = train_df.agg(
            F.array(*map(F.avg, columns)), F.array(*covariances)
        ).first()
        means = np.array(moments[0], float)
        cov_matrix = np.array(moments[1], float).reshape(len(features), -1)
        if not np.isfinite(cov_matrix).all():
            return None
        weights = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1], rcond=1e-12)[0]
        return cls(
            float(means[-1] - weights @ means[:-1]),
            dict(zip(features, weights.tolist())),
        )

    def prediction(self) -> Column:
        """Return a column expression for the model's prediction."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def next_bin_forecasts(
    binned_df: DataFrame,
    keys: Sequence[str],
    train_cutoff: datetime,
    lags: int,
    max_age: timedelta,
) -> DataFrame:
    """Train one autoregressive model on all series' bins before ``train_cutoff`` and predict the remaining bins.

    A bin is a valid sample if its ``lags`` previous bins all start within ``max_age`` of it. Adds the
    ``previous`` and ``predicted`` values. The prediction falls back to ``previous`` if no model could be fitted.
    """
    series_window = Window.partitionBy(*keys).orderBy("time")
    features = {
        f"lag_{lag}": F.lag("value", lag).over(series_window)
        for lag in range(1, lags + 1)
    }

    def build_samples(df: DataFrame) -> DataFrame:
        has_recent_lags = shift(
            F.lag("time", lags).over(series_window), max_age
        ) >= F.col("time")
        return df.withColumns({**features, "is_case": has_recent_lags}).filter(
            "is_case"
        )

    # Filter before the window so that training and prediction each sort only the bins they need.
    model = LinearModel.fit(
        build_samples(binned_df.filter(F.col("time") < timestamp_lit(train_cutoff))),
        list(features),
        "value",
    )
    predicted = (
        F.coalesce(finite_or_null(model.prediction()), "lag_1")
        if model
        else F.col("lag_1")
    )
    return (
        build_samples(
            binned_df.filter(F.col("time") >= timestamp_lit(train_cutoff - max_age))
        )
        .filter(F.col("time") >= timestamp_lit(train_cutoff))
        .select(
            *keys,
            "time",
            "value",
            F.col("lag_1").alias("previous"),
            predicted.alias("predicted"),
        )
    )


def estimate_from_measure(
    points: DataFrame,
    keys: Sequence[str],
    target: str,
    predictor: str,
    bin_width: timedelta,
    test_interval: timedelta,
    min_train: int,
    n_refits: int = 2,
) -> DataFrame:
    """Estimate the ``target`` measure from ``predictor`` in each bin, using a linear regression per source.

    ``bin_role`` is 'gap' if the target is missing, 'test' if the bin starts at a multiple of ``test_interval``,
    and 'train' otherwise. Sources need at least ``min_train`` training bins, over which the predictor must vary.
    Spikes and outages bias least squares, so the fit is iteratively reweighted to downweight large residuals.
    """

    def average_measure(measure: str) -> Column:
        return F.avg(F.when(F.col("measure_name") == measure, F.col("value")))

    bin_role = (
        F.when(F.col("observed").isNull(), "gap")
        .when(F.col("time") == bin_time("time", test_interval), "test")
        .otherwise("train")
    )
    train_predictor = F.when(F.col("bin_role") == "train", F.col("predictor"))
    source_window = Window.partitionBy(*keys)
    predictor_varies = F.min(train_predictor).over(source_window) < F.max(
        train_predictor
    ).over(source_window)
    binned_df = (
        points.groupBy(*keys, bin_time("time", bin_width).alias("time"))
        .agg(
            average_measure(predictor).alias("predictor"),
            average_measure(target).alias("observed"),
        )
        .filter(F.col("predictor").isNotNull())
        .withColumn("bin_role", bin_role)
        .withColumns(
            {
                "_learnable": predictor_varies
                & (F.count(train_predictor).over(source_window) >= min_train),
                "_centred": F.col("predictor")
                - F.avg(train_predictor).over(source_window),
                "_target": F.when(train_predictor.isNotNull(), F.col("observed")),
            }
        )
        .filter("_learnable")
        .withColumn(
            "estimate",
            _fit_weighted_line(
                F.when(F.col("_target").isNotNull(), 1.0), source_window
            ),
        )
    )
    abs_error = F.abs(F.col("_target") - F.col("estimate"))
    for _ in range(n_refits):
        # A perfect fit produces null weights, so the previous estimate is kept.
        weighted_df = binned_df.withColumn(
            "_weight",
            1
            / (1 + F.try_divide(abs_error, F.avg(abs_error).over(source_window)) ** 2),
        )
        binned_df = weighted_df.withColumn(
            "estimate",
            F.coalesce(_fit_weighted_line(F.col("_weight"), source_window), "estimate"),
        )
    return binned_df.drop("_learnable", "_centred", "_target", "_weight")


def _fit_weighted_line(weight: Column, window: WindowSpec) -> Column:
    """Predict ``_target`` from ``_centred`` by weighted least squares, excluding null-weight rows from the fit."""
    x, y = F.col("_centred"), F.col("_target")
    total_weight = F.sum(weight).over(window)
    mean_x, mean_y, mean_xx, mean_xy = (
        F.sum(weight * term).over(window) / total_weight
        for term in (x, y, x * x, x * y)
    )
    slope = F.try_divide(mean_xy - mean_x * mean_y, mean_xx - mean_x * mean_x)
    return F.coalesce(
        finite_or_null(mean_y + slope * (x - mean_x)), finite_or_null(mean_y)
    )

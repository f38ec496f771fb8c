"""Prediction intervals by split-conformal calibration.

The model is fitted on the earlier training rows, and a single margin is calibrated on the later ones.
Residuals are normalised by the forecast's magnitude, because high forecasts have much larger errors.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from zonecast.errors import MissingInputError
from zonecast.model.forecaster import COMPACT_BOOSTING, Boosting, Forecaster
from zonecast.operators.ordered import with_running_totals
from zonecast.operators.splits import split_by_time_fraction
from zonecast.schemas import LABEL_COLUMN

_SCALE_EXPR = "(0.5 + abs(prediction))"


@dataclass(frozen=True)
class IntervalForecaster:
    """A fitted model and its calibrated interval half-width, in units of the forecast's scale."""

    model: Forecaster
    margin: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        coverage: float = 0.9,
        settings: Boosting = COMPACT_BOOSTING,
    ) -> Self:
        """Fit and calibrate. The margin has rank ``coverage * (n + 1)``, capped at n, among n scaled residuals."""
        train_df, calibration_df = split_by_time_fraction(rows, 0.7)
        if train_df.isEmpty():
            raise MissingInputError(
                "Intervals need complete rows in two bins or more, to fit on and to calibrate on"
            )
        model = Forecaster.fit(train_df, settings)
        residuals = model.predict(calibration_df).selectExpr(
            "'all' AS rows",
            f"abs({LABEL_COLUMN} - prediction) / {_SCALE_EXPR} AS error",
        )
        cumulative_counts = with_running_totals(
            residuals.groupBy("rows", "error").count(), ["rows"], "error", ["count"]
        )
        upper_tail = cumulative_counts.filter(
            f"count_running >= least({coverage} * (count_total + 1), count_total)"
        )
        return cls(model, upper_tail.agg(F.min("error")).first()[0])

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``, ``lower_bound`` and ``upper_bound``."""
        forecast = col("prediction")
        half_width = expr(_SCALE_EXPR) * self.margin
        # A ratio cannot be negative, so clip the lower bound at zero, or at the forecast if that is negative.
        lower_bound = greatest(forecast - half_width, least(forecast, lit(0.0)))
        return self.model.predict(rows).withColumns(
            {"lower_bound": lower_bound, "upper_bound": forecast + half_width}
        )

"""Convert forecasts into price multipliers that are set ahead of a supply-demand imbalance."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, when

from zonecast.functions import clock
from zonecast.functions.surge import HIGH_SURGE_DER, SURGE_LEVELS, surge_level
from zonecast.operators.features import with_forecast_bin


@dataclass(frozen=True)
class PricePolicy:
    """Markups in whole percent. They follow the advice of the levels: surge pricing begins with
    'High Surge' and is at its maximum from 'Extreme Surge' on."""

    starts_at: float = HIGH_SURGE_DER
    peaks_at: float = SURGE_LEVELS[-1].floor
    first_markup: int = 20
    top_markup: int = 100
    tick: int = 10
    # Maximum markup decrease per bin, so that drivers who relocate to a zone still benefit.
    easing: int = 30

    def markup(self, ratio_column: str) -> Column:
        """Return the target markup for a demand ratio, before easing."""
        progress = least(
            (col(ratio_column) - self.starts_at) / (self.peaks_at - self.starts_at),
            lit(1.0),
        )
        ticks = floor(progress * (self.top_markup - self.first_markup) / self.tick)
        return when(progress >= 0, self.first_markup + ticks * self.tick).otherwise(0)


def build_price_plan(
    forecasts: DataFrame, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return each zone's multiplier for the next bin, its reason, and the reactive multiplier for comparison.

    Easing makes each markup depend on the previous one. The recurrence unrolls to the maximum of each
    target markup so far minus the easing accrued since, so one running maximum computes it.
    """
    easing_offset = clock.to_bin_index("time_bin") * policy.easing
    markup = (
        F.max(col("called_for") + easing_offset).over(
            Window.partitionBy("zone").orderBy("time_bin")
        )
        - easing_offset
    )
    reason_sql = "CASE WHEN markup = 0 THEN 'base_fare' WHEN markup = called_for THEN 'forecast' ELSE 'easing' END"
    return (
        with_forecast_bin(forecasts)
        .withColumn("called_for", policy.markup("prediction"))
        .withColumns(
            {
                "markup": markup,
                "reactive": policy.markup("der"),
                "surge_level": surge_level("prediction"),
            }
        )
        .selectExpr(
            "zone",
            "forecast_bin",
            "prediction",
            "surge_level",
            "(100 + markup) / 100 AS multiplier",
            f"{reason_sql} AS reason",
            "(100 + reactive) / 100 AS reactive_multiplier",
        )
    )

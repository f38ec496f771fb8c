"""Live forecasting that monitors the model, then retrains and replaces it when its accuracy degrades."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from zonecast.functions.clock import to_bin_index, bin_index_to_timestamp
from zonecast.jobs.weather import CityWeather
from zonecast.model.forecaster import COMPACT_BOOSTING, Boosting, Forecaster
from zonecast.operators.enrichment import filter_scorable_rows, with_model_features
from zonecast.operators.splits import filter_labelled_rows
from zonecast.schemas import LABEL_COLUMN
from zonecast.session import create_local_dataframe, staged
from zonecast.sources.stored import WriteId
from zonecast.streaming.signals import (
    FORECAST_SCHEMA,
    ForecastingJob,
    generate_forecasts,
)


@dataclass(frozen=True)
class RefreshPolicy:
    # The live MAE may exceed the expected MAE by this fraction before a challenger is trained.
    tolerance: float = 0.02
    settings: Boosting = COMPACT_BOOSTING


class RefreshDecision(NamedTuple):
    """The metrics and action recorded after a batch, plus the state needed for the next decision."""

    batch: int = -1
    # One of 'wait', 'first_model', 'keep', 'switch' and 'reject'.
    action: str = "wait"
    watched_rows: int = 0
    live_mae: float | None = None
    champion_mae: float | None = None
    challenger_mae: float | None = None
    # A model's ID is the ID of the batch in which it was trained.
    serving_model: int | None = None
    expected_mae: float | None = None
    last_trained_bin: int = 0
    measured_version: int = 0


_DECISION_SCHEMA = """
    batch BIGINT, action STRING, watched_rows BIGINT, live_mae DOUBLE, champion_mae DOUBLE, challenger_mae DOUBLE,
    serving_model BIGINT, expected_mae DOUBLE, last_trained_bin BIGINT, measured_version BIGINT
"""


def _mae(model: Forecaster | None, df: DataFrame) -> float | None:
    return (
        model
        and model.predict(df)
        .selectExpr(f"avg(abs(prediction - {LABEL_COLUMN}))")
        .first()[0]
    )


def _forecast_with_model_id(
    model: Forecaster, model_id: int, features_df: DataFrame, weather: DataFrame
) -> DataFrame:
    return generate_forecasts(model, features_df, weather).selectExpr(
        "*", f"{model_id}L AS model"
    )


class ModelRefresh(ForecastingJob):
    """Forecasts with the serving model and decides after each batch whether to replace it.

    Live MAE is computed on the labelled rows that have arrived since the last evaluation. If it has
    degraded, the later half of those rows is held out, and a challenger is trained on all earlier history
    and promoted if it beats the champion on the holdout. The first model is trained the same way, as soon
    as two bins have labels. A promoted model immediately scores each zone's latest row. The decision
    log records the serving model's ID, so a restarted job resumes with the same model.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weather: CityWeather,
        policy: RefreshPolicy = RefreshPolicy(),
    ):
        super().__init__(spark, folder, weather, f"{FORECAST_SCHEMA}, model BIGINT")
        self.policy = policy
        self.result = self.table("decisions", _DECISION_SCHEMA, ["batch"], lit("all"))
        self.last = RefreshDecision(
            *self.result.read().orderBy(desc("batch")).first() or ()
        )
        model_id = self.last.serving_model
        self.model = (
            None
            if model_id is None
            else Forecaster.load(spark, f"{folder}/models/{model_id}")
        )

    def forecast(self, features_df: DataFrame, weather: DataFrame) -> DataFrame:
        if self.model is None:
            return self.forecasts.read([])
        return _forecast_with_model_id(
            self.model, self.last.serving_model, features_df, weather
        )

    def apply(self, batch_df: DataFrame, write_id: WriteId) -> None:
        if not self.result.holds(write_id):
            self.follow_trips(batch_df, write_id)
            self._review(write_id.number, write_id)

    def resume(self) -> None:
        """Resume and retry training if there is no model yet, since only weather data may have been missing."""
        super().resume()
        if self.model is None and self.last.batch >= 0:
            self._review(self.last.batch)

    def read(self) -> DataFrame:
        trained_until = when(
            isnotnull("serving_model"), bin_index_to_timestamp("last_trained_bin")
        )
        decisions_df = self.result.read().withColumn("trained_until", trained_until)
        return decisions_df.drop("last_trained_bin", "measured_version")

    def _review(self, batch_id: int, *write_ids: WriteId) -> None:
        weather = self.known_weather.read()
        new_outcomes_df = self._outcomes(weather, self.last.measured_version)
        with staged(
            new_outcomes_df.filter(
                col("time_bin")
                > bin_index_to_timestamp(lit(self.last.last_trained_bin))
            )
        ) as eval_df:
            decision, model = self._decide(batch_id, eval_df, self._outcomes(weather))
        if model is not self.model:
            self.forecasts.upsert(
                _forecast_with_model_id(model, batch_id, self._latest(weather), weather)
            )
        if write_ids or decision != self.last:
            self.result.upsert(
                create_local_dataframe(self.spark, [decision], _DECISION_SCHEMA),
                *write_ids,
            )
        self.last, self.model = decision, model

    def _outcomes(self, weather: DataFrame, after_version: int = 0) -> DataFrame:
        return filter_scorable_rows(
            with_model_features(
                filter_labelled_rows(self.features.read(after_version)), weather
            )
        )

    def _latest(self, weather: DataFrame) -> DataFrame:
        features_df = self.features.read()
        row_number_expr = (
            "row_number() OVER (PARTITION BY zone ORDER BY time_bin DESC) AS age"
        )
        ranked_df = filter_scorable_rows(
            with_model_features(features_df, weather)
        ).selectExpr("*", row_number_expr)
        return ranked_df.filter("age = 1").select(*features_df.columns)

    def _decide(
        self, batch_id: int, eval_df: DataFrame, history_df: DataFrame
    ) -> tuple[RefreshDecision, Forecaster | None]:
        bin_index = to_bin_index("time_bin")
        row_count, split_bin, latest_bin = eval_df.agg(
            count("*"), percentile_approx(bin_index, 0.5), F.max(bin_index)
        ).first()
        decision = self.last._replace(
            batch=batch_id,
            action="wait",
            watched_rows=row_count,
            live_mae=None,
            champion_mae=None,
            challenger_mae=None,
        )
        # Always keep the latest bin in the holdout set.
        split_bin = min(split_bin, latest_bin - 1) if row_count else 0
        is_train = col("time_bin") <= bin_index_to_timestamp(lit(split_bin))
        if row_count == 0 or history_df.filter(is_train).isEmpty():
            return decision, self.model

        decision = decision._replace(
            live_mae=_mae(self.model, eval_df),
            measured_version=self.features.table.version,
        )
        if self.model and decision.live_mae <= decision.expected_mae * (
            1 + self.policy.tolerance
        ):
            return decision._replace(action="keep"), self.model

        challenger = Forecaster.fit(history_df.filter(is_train), self.policy.settings)
        holdout_df = eval_df.filter(~is_train)
        decision = decision._replace(
            champion_mae=_mae(self.model, holdout_df),
            challenger_mae=_mae(challenger, holdout_df),
        )
        if self.model and decision.challenger_mae >= decision.champion_mae:
            # The market is now harder for any model to predict. Reset the baseline so the same MAE won't trigger retraining.
            return (
                decision._replace(action="reject", expected_mae=decision.live_mae),
                self.model,
            )

        challenger.save(f"{self.folder}/models/{batch_id}")
        promotion = decision._replace(
            action="switch" if self.model else "first_model",
            serving_model=batch_id,
            expected_mae=decision.challenger_mae,
            last_trained_bin=split_bin,
        )
        return promotion, challenger

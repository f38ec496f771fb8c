"""Scoring, monitoring and outcome tracking for the stream of JSON requests.

The log has at-least-once delivery, and a duplicate matches its original in every column. However late
a duplicate arrives, deduplication only needs to check the partition for its ``received_at`` timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from zonecast import schemas
from zonecast.defaults import BIN_MINUTES
from zonecast.functions.clock import (
    bin_start,
    format_day,
    minute_interval,
    format_month,
)
from zonecast.functions.surge import heuristic_score
from zonecast.operators.inputs import (
    VALID_REQUEST_FILTER,
    deduplicate_requests,
    out_of_range_fields,
    parse_requests,
)
from zonecast.operators.panel import sum_counts, explode_demand_and_supply
from zonecast.operators.surges import with_surge_level
from zonecast.schemas import COUNT_COLUMNS, PANEL_KEY
from zonecast.session import staged
from zonecast.sources.stored import WriteId, RevisedTable
from zonecast.streaming.counts import upsert_counts
from zonecast.streaming.job import StreamJob

_REQUEST_SCHEMA = "request_id STRING, received_at TIMESTAMP_NTZ"


class RequestScores(StreamJob):
    """Scores each valid request once, using the saved model if given and the heuristic otherwise."""

    def __init__(self, spark: SparkSession, folder: str, model_dir: str | None = None):
        super().__init__(spark, folder)
        self.model = self.pinned_model(model_dir) if model_dir else None
        score_schema = (
            f"{_REQUEST_SCHEMA}, prediction DOUBLE, surge_level STRING, advice STRING"
        )
        quarantine_schema = (
            f"{_REQUEST_SCHEMA}, zone_id BIGINT, body STRING, status STRING"
        )
        self.result = self.table(
            "scores", score_schema, ["request_id"], format_day("received_at")
        )
        self.quarantine = self.table(
            "quarantine", quarantine_schema, ["request_id"], format_month("received_at")
        )

    def apply(self, batch_df: DataFrame, write_id: WriteId) -> None:
        with staged(deduplicate_requests(batch_df)) as requests_df:
            valid_df = requests_df.filter(VALID_REQUEST_FILTER)
            scored_df = (
                self.model.predict(valid_df)
                if self.model
                else valid_df.withColumn("prediction", heuristic_score())
            )
            self.quarantine.insert_missing(
                requests_df.filter(f"NOT {VALID_REQUEST_FILTER}"), write_id
            )
            self.result.insert_missing(with_surge_level(scored_df), write_id)


class RequestHealth(StreamJob):
    """Tracks hourly counts of deliveries, distinct requests, invalid bodies and out-of-range inputs."""

    _TALLIES = ("deliveries", "requests", "invalid_requests", "out_of_range_requests")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        hourly_schema = f"hour_start TIMESTAMP_NTZ, {', '.join(f'{name} BIGINT' for name in self._TALLIES)}"
        self.result = self.table(
            "hours", hourly_schema, ["hour_start"], format_month("hour_start")
        )
        self.seen = self.table(
            "seen", _REQUEST_SCHEMA, ["request_id"], format_day("received_at")
        )

    def apply(self, batch_df: DataFrame, write_id: WriteId) -> None:
        quality_flags = {
            "valid": expr(VALID_REQUEST_FILTER),
            "flagged": size(out_of_range_fields()) > 0,
        }
        parsed_df = deduplicate_requests(batch_df).withColumns(quality_flags)
        with staged(
            parsed_df.selectExpr(
                "request_id", "received_at", "deliveries", *quality_flags
            )
        ) as checked_df:
            seen_df = self.seen.read(self.seen.parts_of(checked_df)).selectExpr(
                "request_id", "false AS is_new"
            )
            requests_df = checked_df.join(seen_df, "request_id", "left").fillna(
                True, "is_new"
            )
            hourly_counts_df = requests_df.groupBy(
                bin_start("received_at", 60).alias("hour_start")
            ).agg(
                expr("sum(deliveries) AS deliveries"),
                expr("count_if(is_new) AS requests"),
                expr("count_if(is_new AND NOT valid) AS invalid_requests"),
                expr("count_if(is_new AND flagged) AS out_of_range_requests"),
            )
            # Write the counts first: a batch replayed after its IDs are stored would find no new requests.
            self.result.merge(hourly_counts_df, self._added_up, write_id)
            self.seen.append(requests_df.filter("is_new"), write_id)

    def _added_up(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(new_df)
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in self._TALLIES))
        )


def union_requests_and_trips(requests_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Union scored requests with trip demand and supply rows, keyed by zone and bin, for ``RequestOutcomes``.

    As one stream they share a checkpoint, and each batch is read and aggregated in a single pass.
    """
    scored_df = (
        parse_requests(requests_df.filter("zone_id IS NOT NULL"))
        .filter(VALID_REQUEST_FILTER)
        .withColumns(
            {
                "prediction": heuristic_score(),
                "ts": col("received_at") + minute_interval(BIN_MINUTES),
            }
        )
        .selectExpr("request_id", "prediction", "zone_id AS zone", "ts")
    )
    return scored_df.unionByName(
        explode_demand_and_supply(trips_df), allowMissingColumns=True
    ).withColumn("time_bin", bin_start("ts"))


class RequestOutcomes(StreamJob):
    """Joins each request's heuristic score to the actual ratio for its zone in the next bin."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        outcome_schema = """request_id STRING, zone BIGINT, forecast_bin TIMESTAMP_NTZ, prediction DOUBLE,
            actual_der DOUBLE, abs_error DOUBLE"""
        self.panel = self.table(
            "panel", schemas.PANEL_SCHEMA, PANEL_KEY, format_month("time_bin")
        )
        self.result = self.table(
            "outcomes",
            outcome_schema,
            ["request_id"],
            format_day("forecast_bin"),
            RevisedTable,
        )

    def apply(self, batch_df: DataFrame, write_id: WriteId) -> None:
        with staged(
            sum_counts(batch_df, [*PANEL_KEY, "request_id", "prediction"])
        ) as aggregated_df:
            upsert_counts(
                self.panel,
                aggregated_df.filter("request_id IS NULL").selectExpr(
                    *PANEL_KEY, *COUNT_COLUMNS
                ),
                write_id,
            )
            keyed_df = aggregated_df.selectExpr(
                "request_id", "zone", "time_bin AS forecast_bin", "prediction"
            )
            self._update_outcomes(
                keyed_df.filter("request_id IS NOT NULL"),
                keyed_df.filter("request_id IS NULL"),
                write_id,
            )

    def read(self) -> DataFrame:
        return self.result.read().drop("revision")

    def _update_outcomes(
        self, requests_df: DataFrame, updated_bins_df: DataFrame, write_id: WriteId
    ) -> None:
        """Write outcomes for new requests and for existing requests whose bins have new trips."""
        join_keys = ["zone", "forecast_bin"]
        days = self.result.parts_of(updated_bins_df)
        months = {
            day.rsplit("-", 1)[0] for day in (*days, *self.result.parts_of(requests_df))
        }
        affected_df = (
            self.result.all_revisions(days)
            .join(updated_bins_df, join_keys, "left_semi")
            .selectExpr(*requests_df.columns)
        )
        actuals_df = self.panel.read(months).selectExpr(
            "zone", "time_bin AS forecast_bin", "der AS actual_der"
        )
        # Nothing downstream relies on the join's partitioning, so Spark can split a bin skewed by a request burst.
        outcomes_df = (
            requests_df.union(affected_df)
            .join(actuals_df, join_keys, "left")
            .dropDuplicates(["request_id"])
        )
        self.result.revise(
            outcomes_df.selectExpr("*", "abs(actual_der - prediction) AS abs_error"),
            write_id,
        )

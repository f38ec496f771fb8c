"""Score a log of JSON requests with the saved model."""

from pyspark.sql import DataFrame

from zonecast.functions.surge import surge_level
from zonecast.model.forecaster import Forecaster
from zonecast.operators.inputs import VALID_REQUEST_FILTER, deduplicate_requests
from zonecast.session import staged
from zonecast.sources.tables import save_table


def score_requests(
    request_log: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Write one row per request to ``scores``, and invalid requests with their body to ``quarantine``."""
    model = Forecaster.load(request_log.sparkSession, model_dir)
    with staged(deduplicate_requests(request_log)) as requests:
        invalid_requests = requests.filter(f"NOT {VALID_REQUEST_FILTER}").selectExpr(
            *request_log.columns, "status AS reason"
        )
        quarantined = save_table(invalid_requests, output_dir, "quarantine").selectExpr(
            "request_id", "'invalid' AS status"
        )
        scored = (
            model.predict(requests.filter(VALID_REQUEST_FILTER))
            .selectExpr("request_id", "'scored' AS status", "prediction")
            .withColumn("surge_level", surge_level("prediction"))
        )
        return save_table(
            scored.unionByName(quarantined, allowMissingColumns=True),
            output_dir,
            "scores",
        )

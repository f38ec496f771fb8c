"""Build the stored panel and the labelled train and test tables from trip files.

Each output directory gets a completion marker once it is fully written. The marker records the input
files and build options, and is stored inside the directory, so overwriting the output removes it.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from zonecast import schemas
from zonecast.defaults import CUTOFF
from zonecast.errors import MissingInputError
from zonecast.operators.features import get_market_feature_names, with_history
from zonecast.operators.panel import zone_panel
from zonecast.operators.splits import build_training_table
from zonecast.session import run_in_parallel
from zonecast.sources import files
from zonecast.sources.tables import save_table
from zonecast.sources.trips import MONTHLY_FILES, TripFolder

log = logging.getLogger(__name__)

SPLITS = ("train", "test")
TABLE_SCHEMA = f"""
    zone BIGINT, time_bin TIMESTAMP_NTZ, split STRING, demand BIGINT, supply BIGINT,
    supply_elasticity DOUBLE, der DOUBLE, target_der DOUBLE, {schemas.LAG_FEATURES_SCHEMA}
"""


@dataclass(frozen=True)
class OutputSummary:
    """An output's row and column counts, and whether this run wrote it or skipped it as already complete."""

    rows: int
    columns: int
    written: bool


@dataclass(frozen=True)
class TablesReport:
    features: list[str]
    outputs: dict[str, OutputSummary]


def _completion_marker_path(output_dir: str, table_name: str) -> str:
    return f"{output_dir}/{table_name}/_COMPLETE.json"


def build_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cutoff: datetime = CUTOFF,
    *,
    layout: str = MONTHLY_FILES,
    supply_time: str = "pickup",
    offsets: str = "rows",
    purge: bool = False,
    splits: Sequence[str] = SPLITS,
    resume: bool = False,
) -> TablesReport:
    """Write ``panel``, then ``train`` and ``test`` from the saved panel, under ``output_dir``.

    With ``resume``, outputs already completed with the same input files and options are skipped.
    Partially written or stale outputs are overwritten.
    """
    source = TripFolder(spark, input_dir, layout)
    panel_config = {"inputs": source.fingerprint(), "supply_time": supply_time}
    split_config = panel_config | {
        "cutoff": cutoff.isoformat(),
        "offsets": offsets,
        "purge": purge,
    }

    def ensure_output(
        name: str, build_config: dict, build_fn: Callable[[], DataFrame]
    ) -> OutputSummary:
        marker = (
            files.read_json_record(spark, _completion_marker_path(output_dir, name))
            if resume
            else None
        )
        needs_write = marker is None or marker["recipe"] != build_config
        if needs_write:
            observation = Observation()
            saved_table = save_table(
                build_fn().observe(observation, expr("count(*) AS rows")),
                output_dir,
                name,
            )
            marker = {
                "recipe": build_config,
                "rows": observation.get["rows"],
                "columns": len(saved_table.columns),
            }
            files.publish_record(
                spark, _completion_marker_path(output_dir, name), marker
            )
        log.info(
            "%s %s: %d rows, %d columns",
            "Wrote" if needs_write else "Kept",
            name,
            marker["rows"],
            marker["columns"],
        )
        return OutputSummary(marker["rows"], marker["columns"], needs_write)

    def build_panel() -> DataFrame:
        source.check_columns()
        return zone_panel(source.trips(), supply_time=supply_time)

    outputs = {"panel": ensure_output("panel", panel_config, build_panel)}
    panel = spark.read.schema(schemas.PANEL_SCHEMA).parquet(f"{output_dir}/panel")
    training_table = build_training_table(with_history(panel, offsets), cutoff, purge)

    def ensure_split(split: str) -> OutputSummary:
        return ensure_output(
            split, split_config, lambda: training_table.filter(col("split") == split)
        )

    outputs |= zip(splits, run_in_parallel(spark, ensure_split, splits))
    feature_names = get_market_feature_names(training_table)
    log.info("Features: %s", ", ".join(feature_names))
    return TablesReport(feature_names, outputs)


def split_sizes(spark: SparkSession, processed_dir: str) -> dict[str, int]:
    """Return the train and test row counts. Raise unless both tables are complete and built from the same inputs."""
    markers = {
        split: files.read_json_record(
            spark, _completion_marker_path(processed_dir, split)
        )
        for split in SPLITS
    }
    missing_splits = " and ".join(
        split for split, marker in markers.items() if marker is None
    )
    if missing_splits:
        raise MissingInputError(
            f"No complete {missing_splits} table in {processed_dir}; run the prepare job first"
        )
    if markers["train"]["recipe"] != markers["test"]["recipe"]:
        raise MissingInputError(
            f"The tables in {processed_dir} come from different runs; resume the prepare job"
        )
    return {split: marker["rows"] for split, marker in markers.items()}


def read_tables(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Read the train and test tables into one DataFrame, after validating them with ``split_sizes``."""
    paths = (f"{processed_dir}/{split}" for split in split_sizes(spark, processed_dir))
    return spark.read.schema(TABLE_SCHEMA).parquet(*paths)

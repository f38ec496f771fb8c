"""The persisted feature table, refreshed incrementally from new trips.

New counts in a bin change that row, the previous row's target and the next two rows' lags. In a
sparse zone those rows can be in any other month. Each zone's first and last three rows per month
are therefore flagged as boundary rows (``edge``), and provide the window context for monthly
partitions that are not rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from zonecast import schemas
from zonecast.functions.clock import format_month
from zonecast.operators.features import rows_back, with_history
from zonecast.operators.panel import with_ratios
from zonecast.schemas import COUNT_COLUMNS, FEATURE_VALUE_COLUMNS, PANEL_KEY
from zonecast.session import staged
from zonecast.sources.stored import WriteId, StoredTable

_ROWS_BEHIND, _ROWS_AHEAD = 2, 1
_BOUNDARY_ROWS = _ROWS_BEHIND + _ROWS_AHEAD
_SCHEMA = f"{schemas.PANEL_SCHEMA}, target_der DOUBLE, {schemas.LAG_FEATURES_SCHEMA}, edge BOOLEAN, action STRING, version BIGINT"


class FeatureStore:
    """Stores each panel row with its features and the table version in which it last changed."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = StoredTable(
            spark,
            table_dir,
            _SCHEMA,
            PANEL_KEY,
            format_month("time_bin"),
            order=["edge"],
        )

    def read(self, changed_after: int = 0) -> DataFrame:
        """Return the rows changed after the given table version, or all rows by default."""
        return (
            self.table.read()
            .filter(f"version > {changed_after}")
            .selectExpr(*PANEL_KEY, *FEATURE_VALUE_COLUMNS)
        )

    def add(self, counts: DataFrame, write_id: WriteId) -> None:
        """Merge new trip counts and recompute the affected features."""
        version = self.table.version + 1
        if not self.table.parts:
            self.table.append(
                _refresh_features(self.table.read(), counts, version), write_id
            )
        elif not self.table.holds(write_id):
            with staged(counts) as new_counts:
                months = self._months_reached(new_counts)
                boundary_rows = self.table.read(
                    set(self.table.parts) - set(months)
                ).filter("edge")
                self.table.replace(
                    months,
                    _refresh_features(
                        self.table.read(months).union(boundary_rows),
                        new_counts,
                        version,
                    ),
                    write_id,
                )

    def latest_changes(self) -> DataFrame:
        """Return the rows inserted or updated by the latest ``add``, with their ``action``.

        Changes are read from the table, so a job that stopped before sending them downstream can recover them.
        """
        changed_rows = self.table.read(self.table.last_written).filter(
            f"version = {self.table.version}"
        )
        return changed_rows.selectExpr(*PANEL_KEY, "action", *FEATURE_VALUE_COLUMNS)

    def _months_reached(self, counts: DataFrame) -> list[str]:
        """Return the monthly partitions containing updated bins or rows whose lags or targets depend on them."""
        boundary_keys = (
            self.table.read().filter("edge").selectExpr(*PANEL_KEY, "false AS touched")
        )
        keys = boundary_keys.union(counts.selectExpr(*PANEL_KEY, "true")).repartition(
            "zone"
        )
        window_spec = f"PARTITION BY zone ORDER BY time_bin ROWS BETWEEN {_ROWS_BEHIND} PRECEDING AND {_ROWS_AHEAD} FOLLOWING"
        flagged_bins = (
            keys.groupBy(*PANEL_KEY)
            .agg(expr("bool_or(touched) AS touched"))
            .selectExpr("time_bin", f"bool_or(touched) OVER ({window_spec}) AS reached")
        )
        return self.table.parts_of(flagged_bins.filter("reached"))


def _refresh_features(
    existing: DataFrame, counts: DataFrame, version: int
) -> DataFrame:
    """Add ``counts`` to the existing rows, recompute the features and tag changed rows with ``version``."""
    values_sql = f"struct({', '.join(FEATURE_VALUE_COLUMNS)})"
    totals = (
        existing.selectExpr(*PANEL_KEY, "action", "version", f"{values_sql} AS before")
        .join(counts, PANEL_KEY, "full")
        .withColumns(
            {
                name: expr(f"coalesce({name}, 0) + coalesce(before.{name}, 0)")
                for name in COUNT_COLUMNS
            }
        )
    )
    lag_month, lead_month = (
        f"trunc(date({rows_back('time_bin', offset)}), 'MONTH')"
        for offset in (_BOUNDARY_ROWS, -_BOUNDARY_ROWS)
    )
    is_unchanged = expr(f"before <=> {values_sql}")
    metadata_columns = {
        "edge": expr(f"coalesce({lag_month} <> {lead_month}, true)"),
        "action": when(is_unchanged, col("action")).otherwise(
            expr("IF(before IS NULL, 'insert', 'update')")
        ),
        "version": when(is_unchanged, col("version")).otherwise(version),
    }
    return with_history(with_ratios(totals)).withColumns(metadata_columns)

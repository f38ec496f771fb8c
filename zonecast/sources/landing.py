"""Export feed tables as monthly files to populate a landing directory or replay historical data."""

import uuid
from collections import defaultdict
from collections.abc import Iterator

from zonecast.session import run_in_parallel
from zonecast.sources import files
from zonecast.sources.trips import Delivery, Feed, TripFolder


def land_files_by_month(source: TripFolder, landing_dir: str) -> Iterator[str]:
    """Write the source's monthly batches to ``landing_dir``, yielding each month once its files have landed.

    Each feed's time and zone columns are written in a single pass. A batch is a directory of part
    files, so no single task has to write a whole month. It is staged and then renamed into place,
    so a stream never reads a partial batch.
    """
    spark, feeds = source.spark, source.feeds()
    staging_dir = f"{landing_dir}/_staging-{uuid.uuid4().hex}"

    def stage_feed(feed: Feed) -> list[files.FileEntry]:
        trips_df = feeds[feed].selectExpr(*feed.required_columns, "file_month")
        trips_df.write.partitionBy("file_month").parquet(f"{staging_dir}/{feed.name}")
        return files.glob(spark, f"{staging_dir}/{feed.name}/file_month=*")

    staged_by_month = defaultdict(list)
    for feed, entries in zip(feeds, run_in_parallel(spark, stage_feed, feeds)):
        for entry in entries:
            staged_by_month[entry.name.removeprefix("file_month=")].append(
                (feed, entry)
            )
    for month in sorted(staged_by_month):
        for feed, entry in staged_by_month[month]:
            files.move(
                spark,
                entry.path,
                f"{landing_dir}/{Delivery(feed.name, month).file_name}",
            )
        yield month


def land_all_files(source: TripFolder, landing_dir: str) -> TripFolder:
    """Write all of the source's batches to ``landing_dir`` under their monthly file names."""
    list(land_files_by_month(source, landing_dir))
    return TripFolder(source.spark, landing_dir)

"""Transform stored weather responses into samples, an hourly archive and 15-minute series.

Each response holds two parallel arrays with one value per hour. All timestamps are in UTC, and
NaN is converted to null when the arrays are exploded.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    floor,
    lead,
    to_date,
)

from zonecast.defaults import BIN_MINUTES, CITY_LOCATION, PERIOD_END, PERIOD_START
from zonecast.functions import clock

# The hourly archive requires responses that start on the hour and have one value per hour.
USABLE_RESPONSE_FILTER = """coalesce(
    pmod(start_epoch_s, 3600) = 0
    AND array_size(temperature_2m) * 3600L = end_epoch_s - start_epoch_s
    AND array_size(precipitation) = array_size(temperature_2m), false)"""

RESPONSE_STATUS_EXPR = """CASE
    WHEN coalesce(array_size(temperature_2m), 0) = 0 OR coalesce(array_size(precipitation), 0) = 0 THEN 'no_data'
    WHEN array_size(temperature_2m) <> array_size(precipitation) THEN 'uneven'
    WHEN array_size(temperature_2m) * 3600L <> end_epoch_s - start_epoch_s THEN 'wrong_span'
    ELSE 'ok' END"""

_DUPLICATE_SALT_BUCKETS = 256
_DAY_S = 24 * 3600

# A location with more responses than this is skewed: a single day could put over 240,000 samples in one task.
CROWDED_RESPONSES = 10_000
# Cap on the broadcast list of skewed locations. Any location beyond it has under 0.1% of the responses.
MAX_SKEWED_LOCATIONS = 1_000


def audit_responses(responses: DataFrame) -> DataFrame:
    """Report each response's status, total and missing value counts, and the response it duplicates, if any."""

    def count_missing_sql(array_col: str) -> str:
        return f"coalesce(array_size(filter({array_col}, value -> value IS NULL OR isnan(value))), 0)"

    # The same location and time range may be fetched many times, so salt the join key to avoid skew.
    span_key = ["location_id", "start_epoch_s", "end_epoch_s"]
    salted = responses.withColumn(
        "salt", expr(f"pmod(xxhash64(response_id), {_DUPLICATE_SALT_BUCKETS})")
    )
    first_fetches = (
        salted.groupBy(*span_key, "salt")
        .agg(F.min("response_id").alias("first_id"))
        .withColumn("first_id", F.min("first_id").over(Window.partitionBy(*span_key)))
    )
    checks = {
        "status": RESPONSE_STATUS_EXPR,
        "temp_values": "coalesce(array_size(temperature_2m), 0)",
        "precip_values": "coalesce(array_size(precipitation), 0)",
        "missing_temp": count_missing_sql("temperature_2m"),
        "missing_precip": count_missing_sql("precipitation"),
    }
    return (
        salted.selectExpr(
            "response_id",
            *span_key,
            "salt",
            *(f"{check} AS {name}" for name, check in checks.items()),
        )
        .join(first_fetches, [*span_key, "salt"], "left")
        .selectExpr(
            "response_id",
            "location_id",
            *checks,
            "nullif(first_id, response_id) AS repeat_of",
        )
    )


def explode_samples(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode responses with equal-length arrays into one row per element, retaining the ``keep`` columns.

    ``hourly_ts`` is the observation hour. ``stretched_ts`` spaces the values evenly from the start
    to the exclusive end, and is the time axis used by the standard model.
    """
    # Split the span into a quotient and remainder to avoid 64-bit overflow when multiplying.
    with_steps = responses.filter(
        "array_size(temperature_2m) = array_size(precipitation)"
    ).selectExpr(
        "*",
        f"start_epoch_s * {clock.MICROS_PER_SECOND} AS start_us",
        f"(end_epoch_s - start_epoch_s) * {clock.MICROS_PER_SECOND} AS span_us",
        "greatest(array_size(temperature_2m) - 1, 1) AS steps",
        "pmod(span_us, steps) AS rest_us",
        "(span_us - rest_us) div steps AS step_us",
    )
    hourly_us = expr(f"start_us + sample_index * {60 * clock.MICROS_PER_MINUTE}")
    stretched_us = expr(
        "start_us + sample_index * step_us + (sample_index * rest_us) div steps"
    )
    explode_expr = (
        "posexplode(arrays_zip(temperature_2m, precipitation)) AS (sample_index, pair)"
    )
    return with_steps.selectExpr("*", explode_expr).select(
        "response_id",
        "sample_index",
        "location_id",
        "fetched_at",
        clock.from_epoch_micros(hourly_us).alias("hourly_ts"),
        clock.from_epoch_micros(stretched_us).alias("stretched_ts"),
        expr("nanvl(double(pair.temperature_2m), NULL) AS temp"),
        expr("nanvl(double(pair.precipitation), NULL) AS precip"),
        *keep,
    )


def keep_latest_samples(samples: DataFrame, periods: Sequence[str] = ()) -> DataFrame:
    """Keep the latest sample per location and hour (by fetch time, then response ID), even if it is null.

    Reapplying this to its own output gives the same archive, so batches can be merged in any order.
    ``periods`` lists columns derived from the hour, such as its day. They are retained, and samples
    already partitioned by location and one of these columns are not shuffled again.
    """
    latest_sample = expr("max(struct(fetched_at, response_id, temp, precip)) AS winner")
    return (
        samples.groupBy(*periods, "location_id", "obs_ts")
        .agg(latest_sample, expr("sum(versions) AS versions"))
        .selectExpr(*periods, "location_id", "obs_ts", "winner.*", "versions")
    )


def build_hourly_archive(
    responses: DataFrame, periods: Sequence[str] = (), versions: str = "1L"
) -> DataFrame:
    """Return one row per location and hour covered by a usable response.

    ``versions`` is SQL for the number of fetches each row represents. For ``periods``, see ``keep_latest_samples``.
    """
    usable_responses = responses.filter(USABLE_RESPONSE_FILTER).withColumn(
        "versions", expr(versions)
    )
    samples = explode_samples(usable_responses, keep=[*periods, "versions"])
    return keep_latest_samples(
        samples.withColumnRenamed("hourly_ts", "obs_ts"), periods
    )


def split_into_daily_responses(responses: DataFrame) -> DataFrame:
    """Split usable responses at day boundaries. Each output row represents ``versions`` fetches.

    Skewed locations are first reduced to their hourly archive, which uses map-side partial aggregation.
    They then have one row per hour, regardless of how often they were fetched.
    """
    skewed_counts = (
        responses.groupBy("location_id")
        .count()
        .filter(col("count") > CROWDED_RESPONSES)
    )
    skewed_keys = broadcast(
        skewed_counts.orderBy(desc("count"), "location_id").limit(MAX_SKEWED_LOCATIONS)
    )
    deduplicated = archive_to_responses(
        build_hourly_archive(responses.join(skewed_keys, "location_id", "left_semi"))
    )
    return _split_at_midnight(
        responses.join(skewed_keys, "location_id", "left_anti")
    ).unionByName(deduplicated)


def _split_at_midnight(responses: DataFrame) -> DataFrame:
    day_starts = f"sequence(start_epoch_s - pmod(start_epoch_s, {_DAY_S}), end_epoch_s - 1, {_DAY_S})"
    slice_start = "(from_s - start_epoch_s) div 3600 + 1"
    slice_length = "(until_s - from_s) div 3600"
    return (
        responses.filter(f"{USABLE_RESPONSE_FILTER} AND start_epoch_s < end_epoch_s")
        .selectExpr("*", f"explode({day_starts}) AS midnight_s")
        .withColumn("from_s", expr("greatest(start_epoch_s, midnight_s)"))
        .withColumn("until_s", expr(f"least(end_epoch_s, midnight_s + {_DAY_S})"))
        .selectExpr(
            "response_id",
            "location_id",
            "fetched_at",
            "from_s AS start_epoch_s",
            "until_s AS end_epoch_s",
            f"slice(temperature_2m, {slice_start}, {slice_length}) AS temperature_2m",
            f"slice(precipitation, {slice_start}, {slice_length}) AS precipitation",
            "1L AS versions",
        )
    )


def archive_to_responses(archive: DataFrame) -> DataFrame:
    """Convert archive rows to one-hour responses, preserving ``versions``."""
    # The values were originally floats, so casting back from double is lossless.
    return archive.withColumn(
        "epoch_us", clock.micros_between(clock.timestamp_literal(clock.EPOCH), "obs_ts")
    ).selectExpr(
        "response_id",
        "location_id",
        "fetched_at",
        f"epoch_us div {clock.MICROS_PER_SECOND} AS start_epoch_s",
        "start_epoch_s + 3600 AS end_epoch_s",
        "array(float(temp)) AS temperature_2m",
        "array(float(precip)) AS precipitation",
        "versions",
    )


def response_start_ts() -> Column:
    """Return a response's ``start_epoch_s`` as a timestamp."""
    return clock.from_epoch_micros(col("start_epoch_s") * clock.MICROS_PER_SECOND)


def repartition_by_location_and_day(daily_responses: DataFrame) -> DataFrame:
    """Repartition single-day responses by location and ``day`` before they are exploded.

    This shuffles the key once per response rather than per value, and spreads skewed locations across days.
    """
    return daily_responses.withColumn("day", to_date(response_start_ts())).repartition(
        "location_id", "day"
    )


def forward_fill(samples: DataFrame) -> DataFrame:
    """Forward-fill each location's samples to every bin from its first sample through its last.

    A sample fills the bins up to the next sample even if its values are null. Bins are generated
    in weekly chunks so that a gap of any length fits in memory.
    """
    location_window = Window.partitionBy("location_id").orderBy("obs_ts")
    chunk_size = clock.BINS_PER_WEEK
    return (
        samples.withColumn("first_bin", clock.ceil_bin_index("obs_ts"))
        .withColumn(
            "last_bin",
            coalesce(
                lead("first_bin").over(location_window) - 1,
                clock.to_bin_index("obs_ts"),
            ),
        )
        .filter("first_bin <= last_bin")
        .selectExpr(
            "*", f"explode(sequence(first_bin, last_bin, {chunk_size})) AS week_start"
        )
        .selectExpr(
            "*",
            f"explode(sequence(week_start, least(week_start + {chunk_size - 1}, last_bin))) AS number",
        )
        .withColumn("time_bin", clock.bin_index_to_timestamp("number"))
        .withColumn("age_minutes", floor(clock.minutes_between("obs_ts", "time_bin")))
        .selectExpr("location_id", "time_bin", "temp", "precip", "age_minutes")
    )


def build_city_series(
    responses: DataFrame,
    location: str = CITY_LOCATION,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
    axis: str = "stretched",
) -> DataFrame:
    """Build a 15-minute series from the first valid response that exactly matches the location and period.

    ``axis`` is ``stretched`` or ``hourly``; see ``explode_samples``. The result is empty if no response
    matches, and has at most 96 rows per day plus one for the end timestamp.
    """
    if axis not in ("stretched", "hourly"):
        raise ValueError(f"axis must be 'stretched' or 'hourly', not {axis!r}")
    start_s, end_s = (
        int((bound - clock.EPOCH).total_seconds()) for bound in (start, end)
    )
    num_hours = (end_s - start_s) // 3600
    response = (
        responses.filter(col("location_id") == location)
        .filter(f"start_epoch_s = {start_s} AND end_epoch_s = {end_s}")
        .filter(
            f"array_size(temperature_2m) = {num_hours} AND array_size(precipitation) = {num_hours}"
        )
        .orderBy("response_id")
        .limit(1)
    )
    samples = explode_samples(response).withColumnRenamed(f"{axis}_ts", "obs_ts")
    return forward_fill(samples).selectExpr("time_bin", "temp", "precip")


def build_archive_series(
    responses: DataFrame, location: str, start: datetime, end: datetime
) -> DataFrame:
    """Upsample a location's hourly archive to 15-minute bins within a period. Missing hours produce no rows."""
    bin_starts = ", ".join(
        f"obs_ts + INTERVAL {minute} MINUTES" for minute in range(0, 60, BIN_MINUTES)
    )
    archive = build_hourly_archive(responses.filter(col("location_id") == location))
    series = archive.selectExpr(
        f"explode(array({bin_starts})) AS time_bin", "temp", "precip"
    )
    return series.filter(clock.in_time_range("time_bin", start, end))


def _find_consecutive_hour_runs(
    archive: DataFrame, periods: Sequence[str]
) -> DataFrame:
    """Return one row per run of consecutive hours in a period that are all complete (``sound``) or all incomplete."""
    window = (
        f"OVER (PARTITION BY {', '.join([*periods, 'location_id'])} ORDER BY obs_ts)"
    )
    prev_in_run = f"lag(obs_ts) {window} = obs_ts - INTERVAL 1 HOUR AND lag(sound) {window} = sound"
    next_in_run = f"lead(obs_ts) {window} = obs_ts + INTERVAL 1 HOUR AND lead(sound) {window} = sound"
    return (
        archive.selectExpr(
            *periods,
            "location_id",
            "obs_ts",
            "temp IS NOT NULL AND precip IS NOT NULL AS sound",
        )
        .selectExpr(
            "*",
            f"({prev_in_run}) IS NOT TRUE AS is_first",
            f"({next_in_run}) IS NOT TRUE AS is_last",
        )
        .filter("is_first OR is_last")
        .selectExpr(
            "*",
            f"IF(is_last, obs_ts, lead(obs_ts) {window}) + INTERVAL 1 HOUR AS run_end",
        )
        .filter("is_first")
        .selectExpr("location_id", "sound", "obs_ts AS run_start", "run_end")
    )


def find_coverage_gaps(archive: DataFrame, periods: Sequence[str] = ()) -> DataFrame:
    """Find maximal runs of hours with missing temp or precip within each location's time range.

    An archive partitioned by location and ``periods`` is reduced to runs before it is shuffled again.
    """
    window_prefix = "OVER (PARTITION BY location_id ORDER BY run_start"
    covered_until = "max(IF(sound, run_end, NULL))"
    # A gap ends at the next complete hour, or at the end of the location's last sample.
    return (
        _find_consecutive_hour_runs(archive, periods)
        .selectExpr(
            "location_id",
            f"""coalesce({covered_until} {window_prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                         min(run_start) {window_prefix})) AS gap_start""",
            f"""CASE WHEN sound THEN run_start
                     WHEN lead(run_start) {window_prefix}) IS NULL THEN run_end END AS gap_end""",
        )
        .filter("gap_start < gap_end")
        .selectExpr("*", "(gap_end - gap_start) div INTERVAL 1 HOUR AS missing_hours")
    )

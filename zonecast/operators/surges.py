"""Surge analysis: shortage rankings, surge episodes, demand spikes and level transition probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, to_date

from zonecast.defaults import BIN_MINUTES
from zonecast.functions import surge
from zonecast.functions.clock import BINS_PER_WEEK
from zonecast.operators.features import bins_back, with_bin_number
from zonecast.session import checkpoint


def with_surge_level(df: DataFrame, ratio_col: str = "prediction") -> DataFrame:
    """Add ``surge_level`` and ``advice`` columns derived from ``ratio_col``."""
    return df.withColumns(
        {
            "surge_level": surge.surge_level(ratio_col),
            "advice": surge.surge_advice(ratio_col),
        }
    )


def find_top_shortages(panel: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` zones by driver shortage per bin, breaking ties by higher demand, then lower zone ID."""
    rank_expr = "row_number() OVER (PARTITION BY time_bin ORDER BY shortage DESC, demand DESC, zone)"
    return (
        panel.selectExpr("*", "demand - supply AS shortage")
        .filter("shortage > 0")
        .selectExpr(
            "time_bin",
            f"{rank_expr} AS shortage_rank",
            "zone",
            "demand",
            "supply",
            "shortage",
            "der",
        )
        .filter(f"shortage_rank <= {top_n}")
    )


def find_surge_episodes(
    panel: DataFrame, threshold: float = surge.SURGE_DER
) -> DataFrame:
    """Return one row per maximal run of a zone's consecutive bins with a ratio of at least ``threshold``."""
    # Gaps and islands: the bin number minus the row number is constant within a consecutive run.
    run_id_expr = "bin_number - row_number() OVER (PARTITION BY zone ORDER BY time_bin)"
    return (
        with_bin_number(panel.filter(col("der") >= threshold))
        .selectExpr("*", f"{run_id_expr} AS run")
        .groupBy("zone", "run")
        .agg(
            expr("min(time_bin) AS start_bin"),
            expr(f"max(time_bin) + INTERVAL {BIN_MINUTES} MINUTES AS end_ts"),
            expr("count(*) AS bin_count"),
            expr("max(der) AS peak_der"),
            expr("min_by(time_bin, struct(-der, time_bin)) AS peak_bin"),
            expr("sum(demand - supply) AS shortage"),
        )
        .drop("run")
    )


def detect_demand_spikes(
    panel: DataFrame, lookback_weeks: int = 4, min_score: float = 3.0
) -> DataFrame:
    """Find bins where demand far exceeds the zone's ``usual_demand`` for that time of week.

    ``usual_demand`` is the mean over ``earlier_weeks``: those of the previous ``lookback_weeks`` with any
    trip citywide on that weekday. Empty bins on those days count as zero. ``score`` is the excess demand
    in Poisson standard deviations, damped for low counts. ``status`` is 'spike', or 'no_history' for
    a bin that has demand but no earlier week to compare against.
    """
    week_lags = range(1, lookback_weeks + 1)
    shifted_days = ", ".join(f"date_add(day, {7 * n})" for n in week_lags)
    panel_with_day = checkpoint(panel).withColumn("day", to_date("time_bin"))
    week_counts = (
        panel_with_day.select("day")
        .distinct()
        .selectExpr(f"explode(array({shifted_days})) AS day")
        .groupBy("day")
        .count()
    )
    lagged_sum = " + ".join(
        f"coalesce({bins_back('demand', n * BINS_PER_WEEK)}, 0)" for n in week_lags
    )
    return (
        with_bin_number(panel_with_day.join(week_counts, "day", "left"))
        .selectExpr(
            *panel.columns,
            "coalesce(count, 0) AS earlier_weeks",
            f"({lagged_sum}) / count AS usual_demand",
        )
        .selectExpr("*", "(demand - usual_demand) / sqrt(usual_demand + 1) AS score")
        .selectExpr("*", "IF(earlier_weeks = 0, 'no_history', 'spike') AS status")
        .filter(coalesce(col("score") >= min_score, col("demand") > 0))
    )


def forecast_level_probabilities(panel: DataFrame, steps: int = 4) -> DataFrame:
    """Forecast each zone's surge level probabilities 1 to ``steps`` bins ahead using a Markov chain.

    Transition probabilities are estimated from the zone's consecutive bins. A level with no observed
    outgoing transitions is treated as an absorbing state.
    """
    num_levels = len(surge.SURGE_LEVELS)
    level_indices = f"sequence(0, {num_levels - 1})"
    transition_counts = ", ".join(
        f"count_if(next_level = {to_level})" for to_level in range(num_levels)
    )
    transitions = (
        with_bin_number(panel)
        .withColumn("level", surge.level_index("der"))
        .selectExpr("zone", "level", f"{bins_back('level', -1)} AS next_level")
        .groupBy("zone", "level")
        .agg(
            expr(f"array({transition_counts}) AS moves"),
            expr("count(next_level) AS pairs"),
        )
        .selectExpr(
            "*",
            "transform(moves, (n, to) -> IF(pairs = 0, double(to = level), n / pairs)) AS chances",
        )
        .selectExpr(
            "*",
            "map_from_entries(collect_list(struct(level, chances)) OVER (PARTITION BY zone)) AS chain",
        )
    )
    next_step_expr = f"""transform({level_indices}, to ->
        aggregate(map_keys(chain), 0D, (total, via) -> total + element_at(ahead, -1)[via] * chain[via][to]))"""
    distributions_expr = f"""aggregate(array_repeat(0, {steps - 1}), array(chances),
        (ahead, unused) -> array_append(ahead, {next_step_expr}))"""
    return (
        transitions.selectExpr(
            "zone", "level", f"posexplode({distributions_expr}) AS (step, outlook)"
        )
        .selectExpr(
            "zone", "level", "step", "posexplode(outlook) AS (reached, probability)"
        )
        .filter("probability > 0")
        .select(
            "zone",
            surge.level_name("level").alias("from_level"),
            expr(f"(step + 1) * {BIN_MINUTES} AS minutes_ahead"),
            surge.level_name("reached").alias("to_level"),
            "probability",
        )
    )

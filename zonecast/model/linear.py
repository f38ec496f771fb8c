"""Per-zone ridge regression on the terms of the heuristic formula."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from zonecast.functions.surge import FORMULA_WEIGHTS
from zonecast.operators.splits import holdout_rows, train_rows
from zonecast.schemas import LABEL_COLUMN
from zonecast.session import checkpoint

WEIGHT_COLUMNS = ["intercept", "w_lag_1", "w_lag_2", "w_elasticity", "w_velocity"]


def _build_gauss_jordan_sql(augmented_matrix: str, size: int) -> str:
    """Build SQL that solves a positive definite linear system by Gauss-Jordan elimination."""
    elimination_sql = """transform(m, (line, i) -> zip_with(line, m[k], (own, pivot) ->
        IF(i = k, pivot / m[k][k], own - pivot * line[k] / m[k][k])))"""
    reduced_sql = f"aggregate(sequence(0, {size - 1}), {augmented_matrix}, (m, k) -> {elimination_sql})"
    return f"transform({reduced_sql}, line -> line[{size}])"


def fit_zone_models(rows: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Fit each zone's weights on its 'train' rows and return them with the MAE on its 'test' rows.

    The normal equations are plain sums, so an ordinary aggregation builds them without collecting
    a zone's rows. All five weights are regularised, which makes the solution unique.
    """
    num_weights = len(WEIGHT_COLUMNS)
    term_exprs = [
        f"double({term}) AS x{i}"
        for i, term in enumerate(["1", *FORMULA_WEIGHTS, LABEL_COLUMN])
    ]
    complete_df = checkpoint(rows.selectExpr("zone", "split", *term_exprs).dropna())

    def build_equation_sql(i: int) -> str:
        sum_exprs = (
            f"sum(x{min(i, j)} * x{max(i, j)}) + {l2_penalty if i == j else 0}D"
            for j in range(num_weights + 1)
        )
        return f"array({', '.join(sum_exprs)})"

    weights_df = (
        train_rows(complete_df)
        .groupBy("zone")
        .agg(
            expr("count(*) AS train_rows"),
            expr(
                f"array({', '.join(map(build_equation_sql, range(num_weights)))}) AS system"
            ),
        )
        .selectExpr(
            "zone",
            "train_rows",
            f"{_build_gauss_jordan_sql('system', num_weights)} AS w",
        )
        .selectExpr(
            "zone",
            "train_rows",
            *(f"w[{i}] AS {name}" for i, name in enumerate(WEIGHT_COLUMNS)),
        )
    )
    abs_error_sql = f"abs({' + '.join(f'{name} * x{i}' for i, name in enumerate(WEIGHT_COLUMNS))} - x{num_weights})"
    return (
        weights_df.join(holdout_rows(complete_df), "zone", "left")
        .groupBy(*weights_df.columns)
        .agg(
            expr("count(split) AS test_rows"), expr(f"avg({abs_error_sql}) AS test_mae")
        )
        .selectExpr("zone", "train_rows", "test_rows", *WEIGHT_COLUMNS, "test_mae")
    )

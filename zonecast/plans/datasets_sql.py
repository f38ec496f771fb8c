"""DuckDB SQL for the queries in ``datasets``."""

from zonecast.plans.inputs_sql import DESIGN_CTE, FEATURES_CTE

TRAINING_TABLES = f"""WITH {FEATURES_CTE}
SELECT zone, time_bin, split, * EXCLUDE (zone, time_bin, split) FROM features WHERE target_der IS NOT NULL"""

TRAINING_TABLES_BY_ZONE = f"""WITH {FEATURES_CTE}
SELECT split, zone, count(*) AS row_count, min(time_bin) AS first_bin, max(time_bin) AS last_bin,
       sum(demand)::BIGINT AS demand, sum(supply)::BIGINT AS supply, avg(target_der) AS mean_target
FROM features WHERE target_der IS NOT NULL GROUP BY split, zone"""

DESIGN_MATRIX = f"WITH {DESIGN_CTE} SELECT * FROM design"

PURGED_SPLIT = f"""WITH {FEATURES_CTE}
SELECT zone, time_bin, split, der, lead(time_bin) OVER (PARTITION BY zone ORDER BY time_bin) AS target_bin, target_der
FROM features QUALIFY target_bin < '2025-02-15' OR (split = 'test' AND target_bin IS NOT NULL)"""

SPLIT_SIZES = f"""WITH {DESIGN_CTE}
SELECT f.split, count(DISTINCT zone) AS zone_count, count(*) AS panel_rows, count(f.target_der) AS labelled_rows,
       count(f.target_der + f.lag_der_2) AS lagged_rows, count(d.split) AS complete_rows
FROM features f LEFT JOIN design d USING (zone, time_bin) GROUP BY f.split"""

FOLD_MEMBERS = f"""WITH {FEATURES_CTE}, folds (fold, cutoff, test_end) AS (
    VALUES (1, TIMESTAMP '2025-02-01', TIMESTAMP '2025-02-15'),
           (2, TIMESTAMP '2025-02-15', TIMESTAMP '2025-03-01'),
           (3, TIMESTAMP '2025-03-01', TIMESTAMP 'infinity'))
SELECT fold, zone, time_bin, IF(time_bin < cutoff, 'train', 'test') AS role, der, target_der
FROM features JOIN folds ON time_bin < test_end WHERE target_der IS NOT NULL"""

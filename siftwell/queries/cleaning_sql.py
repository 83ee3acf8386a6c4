"""DuckDB SQL equivalents of the cleaning queries."""

from collections.abc import Sequence

from siftwell.plans.customers import NUMERIC_ATTRIBUTES
from siftwell.queries.tables import MEASURES
from siftwell.queries.tables_sql import (
    ACTIVITY_MEASURE_COLUMNS,
    PURCHASES,
    cells,
    format_per_column,
    number,
    unpivot_numeric,
    statistics,
    cast_to_double,
)

_CUSTOMER_DOUBLES = ("income", "spending_score", "years_as_customer")
_DOUBLES = {
    "purchases": ("amount", "discount"),
    "customer_profiles": _CUSTOMER_DOUBLES,
    "customer_updates": _CUSTOMER_DOUBLES,
    "value_predictions": ("actual", "predicted"),
    "orders": ("o_totalprice",),
    "lineitem": ("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
}


def _issues_sql(table: str) -> str:
    return f"""(
    WITH t AS {cast_to_double(table, _DOUBLES[table])}
    SELECT '{table}' AS table_name, 'missing_values' AS issue, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM t) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT '{table}', 'duplicate_rows', '*', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)) FROM t)"""


def _impute_sql(table: str, columns: Sequence[str], aggregate: str) -> str:
    replacements = format_per_column(
        f"coalesce({{c}}, {aggregate}({{c}}) OVER ()) AS {{c}}", columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {cast_to_double(table, columns)})"


def _with_statistics(table: str, columns: Sequence[str]) -> str:
    unpivot_sql = unpivot_numeric(table, columns)
    join_sql = f"{unpivot_sql} JOIN {statistics(unpivot_sql)} USING (column_name)"
    return f"(SELECT *, abs(x - mean) / nullif(std, 0) AS z FROM {join_sql})"


_X = number("{c}")
_Q1, _Q3 = (
    f"quantile_cont({_X}, {probability}) OVER ()" for probability in (0.25, 0.75)
)
_WITHIN_FENCES = f"coalesce({_X} BETWEEN {_Q1} - 1.5 * ({_Q3} - {_Q1}) AND {_Q3} + 1.5 * ({_Q3} - {_Q1}), true)"
_WITHIN_THREE_DEVIATIONS = f"coalesce(abs({_X} - avg({_X}) OVER ()) / nullif(stddev({_X}) OVER (), 0) <= 3, true)"

VALIDATE_DATASETS = (
    f"FROM ({' UNION ALL '.join(map(_issues_sql, _DOUBLES))}) WHERE n > 0"
)

VALIDATE_AND_CLEAN = f"WITH t AS (SELECT DISTINCT * FROM {PURCHASES}) FROM {_impute_sql('t', MEASURES, 'median')}"

DROP_DUPLICATE_ROWS = f"SELECT *, count(*) AS n_copies FROM {PURCHASES} GROUP BY ALL"

DROP_MISSING_ROWS = f"FROM {PURCHASES} WHERE COLUMNS(*) IS NOT NULL"

FILL_MISSING_MEAN = f"FROM {_impute_sql('purchases', MEASURES, 'avg')}"

FILL_MISSING_MEDIAN = (
    f"FROM {_impute_sql('activity_wide', ACTIVITY_MEASURE_COLUMNS, 'median')}"
)

COMPARE_MISSING_STRATEGIES = f"""
WITH t AS {cast_to_double("customer_profiles", NUMERIC_ATTRIBUTES)},
outcomes AS (
    SELECT 'drop' AS strategy, * FROM t WHERE COLUMNS(*) IS NOT NULL
    UNION ALL SELECT 'mean', * FROM {_impute_sql("t", NUMERIC_ATTRIBUTES, "avg")}
    UNION ALL SELECT 'median', * FROM {_impute_sql("t", NUMERIC_ATTRIBUTES, "median")}),
earlier AS (SELECT *, unnest(['drop', 'mean', 'median']) AS strategy FROM {statistics(cells("t", NUMERIC_ATTRIBUTES))})
SELECT strategy, column_name, coalesce(later.n_rows, 0) AS n_rows,
       if(strategy = 'drop', 0, later.n - earlier.n) AS n_filled, later.mean, later.median, later.std
FROM earlier
LEFT JOIN {statistics(cells("outcomes", NUMERIC_ATTRIBUTES), "strategy, column_name")} later
USING (strategy, column_name)"""

OUTLIER_COUNTS = f"""
SELECT column_name, count(x) AS n_present, count(*) FILTER (x < lower_fence OR x > upper_fence) AS n_iqr,
       count(*) FILTER (z > 3) AS n_zscore
FROM {_with_statistics("activity_wide", ACTIVITY_MEASURE_COLUMNS)} GROUP BY ALL"""

DETECT_OUTLIERS_IQR = f"""
SELECT purchase_id, loaded_at, column_name, x AS value, lower_fence, upper_fence
FROM {_with_statistics("purchases", MEASURES)} WHERE x < lower_fence OR x > upper_fence"""

DETECT_OUTLIERS_ZSCORE = f"""
SELECT customer_id, column_name, x AS value, z
FROM {_with_statistics("activity_wide", ACTIVITY_MEASURE_COLUMNS)} WHERE z > 3"""

REMOVE_OUTLIERS_IQR = f"FROM purchases QUALIFY {format_per_column(_WITHIN_FENCES, ('amount', 'quantity'), ' AND ')}"

REMOVE_OUTLIERS_ZSCORE = f"FROM customer_profiles QUALIFY {format_per_column(_WITHIN_THREE_DEVIATIONS, NUMERIC_ATTRIBUTES, ' AND ')}"

REMOVE_OUTLIERS_UNTIL_STABLE = f"""
WITH RECURSIVE remaining AS (
    SELECT 1 AS round_no, amount AS x FROM {PURCHASES} WHERE amount IS NOT NULL
    UNION ALL
    SELECT round_no + 1, x
    FROM (SELECT *, abs(x - avg(x) OVER ()) / nullif(stddev(x) OVER (), 0) AS z FROM remaining)
    QUALIFY z <= 3 AND max(z) OVER () > 3)
SELECT round_no, count(*) AS n_values, avg(x) AS mean, stddev(x) AS std,
       coalesce(n_values - lead(n_values) OVER (ORDER BY round_no), 0) AS n_removed
FROM remaining GROUP BY round_no"""

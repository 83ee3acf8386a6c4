"""DuckDB reference SQL for the profiling queries."""

from collections.abc import Sequence

from siftwell.plans.customers import (
    CHARTED_ATTRIBUTES,
    NUMERIC_ATTRIBUTES,
    TEXT_ATTRIBUTES,
)
from siftwell.queries.tables import MEASURES
from siftwell.queries.tables_sql import (
    ACTIVITY_COLUMNS,
    ACTIVITY_NUMERIC_COLUMNS,
    ACTIVITY_TEXT_COLUMNS,
    PURCHASE_NUMERIC_COLUMNS,
    PURCHASE_TEXT_COLUMNS,
    PURCHASES,
    DISTINCT_UPDATES,
    cells,
    format_per_column,
    unpivot_numeric,
    statistics,
    cast_to_double,
)


def _text_profile_sql(table: str, columns: Sequence[str]) -> str:
    return f"""(
    SELECT column_name, sum(n) AS n_rows, count(x) AS unique_values,
           first(x ORDER BY n DESC, x) FILTER (x IS NOT NULL) AS most_frequent,
           coalesce(max(n) FILTER (x IS NOT NULL), 0) AS most_frequent_count,
           last(x ORDER BY n DESC, x) FILTER (x IS NOT NULL) AS least_frequent,
           coalesce(min(n) FILTER (x IS NOT NULL), 0) AS least_frequent_count
    FROM (SELECT column_name, x, count(*) AS n FROM {cells(table, columns)} GROUP BY ALL)
    GROUP BY column_name)"""


def _histograms_sql(values: str, by: str) -> str:
    return f"""(
    WITH spans AS (
        SELECT {by}, min(x) - (min(x) = max(x))::INT / 2 AS lo, max(x) + (min(x) = max(x))::INT / 2 AS hi
        FROM {values} WHERE x IS NOT NULL GROUP BY ALL),
    counts AS (
        SELECT {by}, least(19, floor(20 * (x - lo) / (hi - lo))) AS bin, count(*) AS n
        FROM {values} JOIN spans USING ({by}) WHERE x IS NOT NULL GROUP BY ALL)
    SELECT {by}, bin::INT AS bin, lo + bin * (hi - lo) / 20 AS lower_edge,
           lo + (bin + 1) * (hi - lo) / 20 AS upper_edge, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(20)) AS bin FROM spans) LEFT JOIN counts USING ({by}, bin))"""


def _missing_pattern_sql(columns: Sequence[str]) -> str:
    return f"concat({format_per_column('({c} IS NULL)::INT', columns)})"


_ACTIVITY = cast_to_double("activity_wide", ACTIVITY_NUMERIC_COLUMNS)
_ACTIVITY_STATISTICS = statistics(
    unpivot_numeric("activity_wide", ACTIVITY_NUMERIC_COLUMNS)
)
_PURCHASE_STATISTICS = statistics(
    unpivot_numeric("purchases", PURCHASE_NUMERIC_COLUMNS)
)
_CUSTOMER_NUMBERS = ("customer_id", *NUMERIC_ATTRIBUTES, "high_value_customer")
_CUSTOMER_COLUMNS = (
    "customer_id",
    *NUMERIC_ATTRIBUTES,
    *TEXT_ATTRIBUTES,
    "high_value_customer",
)
_MISSING = "(UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM t) ON COLUMNS(*) INTO NAME column_name VALUE n)"
_ISSUES = """
    SELECT column_name, 'zero_variance' AS issue FROM numbers WHERE std = 0
    UNION ALL SELECT column_name, 'mostly_zeros' FROM numbers WHERE zeros / n_rows > 0.5
    UNION ALL SELECT column_name, 'all_unique' FROM texts WHERE unique_values = n_rows
    UNION ALL SELECT column_name, 'single_value' FROM texts WHERE unique_values = 1"""

QUALITY_REPORT = f"""
WITH t AS {PURCHASES}, numbers AS {_PURCHASE_STATISTICS}, texts AS {_text_profile_sql("purchases", PURCHASE_TEXT_COLUMNS)},
whole AS (SELECT count(*) AS total, total - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)) AS copies FROM t)
SELECT '*' AS column_name, unnest(['rows', 'columns', 'duplicate_rows', 'duplicate_percentage']) AS metric,
       unnest([total, 11, copies, 100 * copies / total]) AS number, NULL::VARCHAR AS label FROM whole
UNION ALL
SELECT column_name, unnest(['missing', 'missing_percentage']), unnest([n, 100 * n / (SELECT total FROM whole)]), NULL
FROM {_MISSING}
UNION ALL
SELECT column_name, unnest(['mean', 'median', 'std', 'min', 'max', 'zeros', 'negative_values']),
       unnest([mean, median, std, min_value, max_value, zeros, negative_values]), NULL FROM numbers
UNION ALL
SELECT column_name, unnest(['unique_values', 'most_frequent', 'least_frequent']),
       unnest([unique_values, most_frequent_count, least_frequent_count]),
       unnest([NULL, most_frequent, least_frequent]) FROM texts
UNION ALL
SELECT *, 1, NULL FROM ({_ISSUES})"""

QUALITY_ISSUES = f"""
WITH numbers AS {_ACTIVITY_STATISTICS}, texts AS {_text_profile_sql("activity_wide", ACTIVITY_TEXT_COLUMNS)} {_ISSUES}"""

DATA_PROFILE = f"""
WITH t AS {cast_to_double("customer_profiles", _CUSTOMER_NUMBERS)}
SELECT 'histogram' AS panel, column_name, bin::VARCHAR AS bucket, lower_edge, upper_edge, n
FROM {_histograms_sql(cells("t", _CUSTOMER_NUMBERS), "column_name")}
UNION ALL SELECT 'pattern', '*', {_missing_pattern_sql(_CUSTOMER_COLUMNS)}, NULL, NULL, count(*) FROM t GROUP BY 3
UNION ALL SELECT 'missing', column_name, '*', NULL, NULL, n FROM {_MISSING} WHERE n > 0
UNION ALL (SELECT 'top', 'region', region, NULL, NULL, count(*) AS n FROM t WHERE region IS NOT NULL
           GROUP BY region ORDER BY n DESC, region LIMIT 10)"""

MISSING_SUMMARY = f"""
WITH t AS {_ACTIVITY},
per_column AS (
    SELECT column_name, list_position({list(ACTIVITY_COLUMNS)}, column_name) AS position,
           CASE WHEN column_name IN {ACTIVITY_NUMERIC_COLUMNS} THEN 'numeric'
                WHEN column_name IN {ACTIVITY_TEXT_COLUMNS} THEN 'text' ELSE 'other' END AS kind,
           (SELECT count(*) FROM t) AS n_cells, n AS n_missing
    FROM {_MISSING})
SELECT *, 100 * n_missing / n_cells AS missing_percentage
FROM (FROM per_column UNION ALL SELECT '*', 0, 'table', sum(n_cells)::BIGINT, sum(n_missing)::BIGINT FROM per_column)"""

MISSING_PATTERNS = f"""
SELECT {_missing_pattern_sql(ACTIVITY_COLUMNS)} AS pattern,
       {format_per_column("({c} IS NULL)::INT", ACTIVITY_COLUMNS, " + ")} AS n_missing_columns,
       count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM activity_wide) AS percentage
FROM {_ACTIVITY} GROUP BY 1, 2"""

BASIC_STATISTICS = f"SELECT column_name, mean, std, n_rows FROM {statistics(unpivot_numeric('purchases', MEASURES))}"

NUMERIC_PROFILE = f"""
SELECT column_name, mean, median, std, min_value, max_value, zeros, negative_values FROM {_ACTIVITY_STATISTICS}"""

DESCRIBE_NUMERIC = f"SELECT column_name, n, mean, std, min_value, q1, median, q3, max_value FROM {_PURCHASE_STATISTICS}"

CATEGORICAL_PROFILE = f"SELECT * EXCLUDE (n_rows) FROM {_text_profile_sql('activity_wide', ACTIVITY_TEXT_COLUMNS)}"

VALUE_COUNTS = f"""
SELECT column_name, x AS value, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY column_name) AS percentage,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, x) AS place
FROM {cells("purchases", ("city", "channel"))} WHERE x IS NOT NULL GROUP BY column_name, x"""

TARGET_DISTRIBUTION = """
SELECT high_value_customer AS label, count(*) AS n, 100 * n / sum(n) OVER () AS percentage
FROM customer_profiles GROUP BY 1"""

NUMERIC_HISTOGRAMS = (
    f"FROM {_histograms_sql(unpivot_numeric('purchases', MEASURES), 'column_name')}"
)

CLASS_HISTOGRAMS = f"""
WITH t AS (SELECT *, high_value_customer AS label FROM customer_profiles)
FROM {_histograms_sql(unpivot_numeric("t", CHARTED_ATTRIBUTES), "column_name, label")}"""

CORRELATION_MATRIX = f"""
WITH t AS (SELECT *, customer_id AS id FROM activity_wide),
c AS (
    SELECT id, column_name, x - min(x) OVER (PARTITION BY column_name) AS x FROM {unpivot_numeric("t", ACTIVITY_NUMERIC_COLUMNS)}),
pairs AS (
    SELECT a.column_name AS feature_1, b.column_name AS feature_2, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM c a JOIN c b USING (id))
SELECT feature_1, feature_2, count(x) AS n_pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs GROUP BY ALL"""

HIGH_CORRELATION_PAIRS = f"""
SELECT feature_1, feature_2, correlation FROM (SELECT *, {list(ACTIVITY_NUMERIC_COLUMNS)} AS names FROM ({CORRELATION_MATRIX}))
WHERE list_position(names, feature_1) < list_position(names, feature_2) AND abs(correlation) >= 0.8"""

STATISTICS_BY_CUSTOMER = f"""
WITH amounts AS (SELECT customer_id, amount AS x FROM {PURCHASES} WHERE customer_id IS NOT NULL)
SELECT customer_id, n_rows, n_rows - n AS n_missing, mean, std, q1, median, q3,
       count(*) FILTER (x < lower_fence - 1e-9 OR x > upper_fence + 1e-9) AS n_outliers
FROM amounts JOIN {statistics("amounts", "customer_id")} USING (customer_id) GROUP BY ALL"""

MONTHLY_PROFILE_SHIFT = f"""
WITH dated AS (SELECT *, date_trunc('month', updated_at)::DATE AS month_start FROM {DISTINCT_UPDATES})
SELECT month_start, column_name, m.n_rows, 100 * (m.n_rows - m.n) / m.n_rows AS missing_percentage, m.mean, m.median,
       (m.mean - p.mean) / nullif(p.std, 0) AS mean_shift
FROM {statistics(unpivot_numeric("dated", NUMERIC_ATTRIBUTES), "month_start, column_name")} m
LEFT JOIN {statistics(unpivot_numeric("customer_profiles", NUMERIC_ATTRIBUTES))} p USING (column_name)"""

"""DuckDB reference SQL for the streaming queries' output after all input is processed."""

from siftwell.plans.customers import NUMERIC_ATTRIBUTES
from siftwell.queries.tables import MEASURES
from siftwell.queries.tables_sql import (
    DISTINCT_UPDATES,
    unpivot_numeric,
    parse_timestamp,
    statistics,
)

STREAM_DROP_DUPLICATES = f"FROM {DISTINCT_UPDATES}"

STREAM_DAILY_QUALITY = f"""
WITH dated AS (SELECT *, if({parse_timestamp("date")} IS NULL, 'undated', date[:10]) AS day FROM purchases)
SELECT day, column_name, n_rows, n_rows - n AS n_missing, 100 * n_missing / n_rows AS missing_percentage,
       zeros, negative_values, zeros / n_rows > 0.5 AS mostly_zeros
FROM {statistics(unpivot_numeric("dated", MEASURES), "day, column_name")}"""

STREAM_RUNNING_STATISTICS = f"""
SELECT customer_id, n_rows, mean, std, min_value, max_value, zeros, negative_values
FROM {statistics(unpivot_numeric("purchases", ("amount",)), "customer_id")} WHERE customer_id IS NOT NULL"""

STREAM_MODEL_ACCURACY = """
SELECT model_name, date_trunc('month', scored_at)::DATE AS month_start, count(*) AS n_rows,
       count(actual = predicted) AS n_judged, count(*) FILTER (actual = predicted) AS n_correct,
       n_correct / nullif(n_judged, 0) AS accuracy
FROM class_predictions GROUP BY 1, 2"""

STREAM_OUTLIER_ALERTS = f"""
SELECT update_id, column_name, customer_id, x AS value, lower_fence, upper_fence
FROM {unpivot_numeric(DISTINCT_UPDATES, NUMERIC_ATTRIBUTES)}
JOIN {statistics(unpivot_numeric("customer_profiles", NUMERIC_ATTRIBUTES))} USING (column_name)
WHERE x < lower_fence OR x > upper_fence"""

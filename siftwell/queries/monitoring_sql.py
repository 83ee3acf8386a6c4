"""DuckDB SQL equivalents of the monitoring queries."""

_LABELLED = """
WITH used AS (FROM class_predictions WHERE actual IS NOT NULL AND predicted IS NOT NULL),
labels AS (
    SELECT *, (row_number() OVER (PARTITION BY model_name ORDER BY label) - 1)::INT AS place
    FROM (SELECT model_name, actual AS label FROM used UNION SELECT model_name, predicted FROM used))"""

MODEL_ACCURACY = """
SELECT model_name, count(*) AS n_rows, count(actual = predicted) AS n_judged,
       count(*) FILTER (actual = predicted) AS n_correct, n_correct / nullif(n_judged, 0) AS accuracy,
       n_judged > 0 AND row_number() OVER (ORDER BY accuracy DESC NULLS LAST, model_name) = 1 AS is_best
FROM class_predictions GROUP BY model_name"""

CLASSIFICATION_REPORT = f"""{_LABELLED},
classes AS (
    SELECT model_name, label, count(*) FILTER (actual = label) AS support,
           count(*) FILTER (actual = label AND predicted = label) AS hits,
           coalesce(hits / nullif(count(*) FILTER (predicted = label), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM labels JOIN used USING (model_name) GROUP BY model_name, label)
SELECT model_name, 'class' AS kind, label, p AS class_precision, r AS class_recall, f AS f1, support FROM classes
UNION ALL
SELECT model_name, 'macro', '*', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', '*', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', '*', NULL, NULL, avg((actual = predicted)::INT), count(*)
FROM used GROUP BY model_name"""

CONFUSION_MATRIX = f"""{_LABELLED},
grid AS (
    SELECT model_name, a.label AS actual, p.label AS predicted, a.place AS actual_index, p.place AS predicted_index
    FROM labels a JOIN labels p USING (model_name))
SELECT grid.*, count(case_id) AS n FROM grid LEFT JOIN used USING (model_name, actual, predicted) GROUP BY ALL"""

REGRESSION_METRICS = """
WITH used AS (
    SELECT model_name, actual, actual - predicted AS e, actual - avg(actual) OVER (PARTITION BY model_name) AS d
    FROM value_predictions WHERE isfinite(actual) AND isfinite(predicted))
SELECT model_name, count(e) AS n, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN n < 2 THEN NULL WHEN min(actual) = max(actual) THEN (mae = 0)::INT
            ELSE 1 - sum(e * e) / sum(d * d) END AS r2
FROM (SELECT DISTINCT model_name FROM value_predictions) LEFT JOIN used USING (model_name) GROUP BY model_name"""

APPEND_EXPERIMENT_LOG = """
WITH elements AS (
    SELECT entry_id, 'parameter' AS kind, p.name, p.value AS text_value, NULL::DOUBLE AS number_value
    FROM (SELECT entry_id, unnest(parameters) AS p FROM experiment_runs)
    UNION ALL
    SELECT entry_id, 'metric', m.name, NULL, m.value FROM (SELECT entry_id, unnest(metrics) AS m FROM experiment_runs))
SELECT entry_id, logged_at, experiment_name, model_path, coalesce(kind, 'none') AS kind, name, text_value, number_value
FROM experiment_runs LEFT JOIN elements USING (entry_id)"""

BEST_EXPERIMENT_RUNS = """
SELECT experiment_name, m.name AS metric, m.value AS best_value, entry_id, logged_at, model_path,
       count(DISTINCT entry_id) OVER rivals AS n_runs
FROM (SELECT *, unnest(metrics) AS m FROM experiment_runs)
WHERE m.name IN ('accuracy', 'mse') AND isfinite(m.value)
WINDOW rivals AS (PARTITION BY experiment_name, m.name)
QUALIFY row_number() OVER (rivals ORDER BY if(m.name = 'mse', m.value, -m.value), entry_id) = 1"""

"""DuckDB reference SQL for the preparation queries that involve no randomness."""

from collections.abc import Sequence

from siftwell.plans.customers import NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES
from siftwell.queries.tables import MEASURES
from siftwell.queries.tables_sql import (
    ACTIVITY_MEASURE_COLUMNS,
    ACTIVITY_NUMERIC_COLUMNS,
    ACTIVITY_TEXT_COLUMNS,
    DISTINCT_UPDATES,
    cells,
    date_parts,
    format_per_column,
    parse_timestamp,
    cast_to_double,
)


def _dummy_categories_sql(table: str, columns: Sequence[str]) -> str:
    return f"""(
    FROM (SELECT DISTINCT column_name, x FROM {cells(table, columns)} WHERE x IS NOT NULL)
    QUALIFY x > min(x) OVER (PARTITION BY column_name))"""


_SCALED = [name for name in ACTIVITY_MEASURE_COLUMNS if name != "synced_epoch"]
_SET_DUMMY = (
    "if({c} IN (SELECT x FROM dummies WHERE column_name = '{c}'), ['{c}_' || {c}], [])"
)
_SET_DUMMIES = (
    f"list_concat({format_per_column(_SET_DUMMY, TEXT_ATTRIBUTES)}) AS set_dummies"
)
_AS_IN_TRAINING = (
    "(coalesce({c}, (SELECT median({c}) FROM profiles)) - (SELECT avg({c}) FROM filled))"
    " / (SELECT nullif(stddev({c}), 0) FROM filled) AS {c}"
)
_FROM_0_TO_1 = (
    "({c} - min({c}) OVER ()) / nullif(max({c}) OVER () - min({c}) OVER (), 0) AS {c}"
)

SCALE_STANDARD = f"""
SELECT customer_id, {format_per_column("({c} - avg({c}) OVER ()) / nullif(stddev({c}) OVER (), 0) AS {c}", _SCALED)}
FROM {cast_to_double("activity_wide", _SCALED)}"""

SCALE_MINMAX = f"SELECT * REPLACE ({format_per_column(_FROM_0_TO_1, MEASURES)}) FROM {cast_to_double('purchases', MEASURES)}"

DATE_FEATURES = f"""
SELECT purchase_id, date AS date_text, parsed AS date, {date_parts("parsed")}
FROM (SELECT *, {parse_timestamp("date")} AS parsed FROM purchases)"""

DERIVE_HIGH_VALUE_FLAG = f"""
SELECT update_id, customer_id,
       if(income > 55000 AND spending_score > 60 AND num_purchases > 15, 1, 0) AS high_value_customer
FROM {cast_to_double("customer_updates", NUMERIC_ATTRIBUTES)}"""

DUMMY_ENCODE = f"""
WITH dummies AS {_dummy_categories_sql("customer_profiles", TEXT_ATTRIBUTES)}
SELECT customer_id, {_SET_DUMMIES}, (SELECT count(*)::INT FROM dummies) AS n_dummies FROM customer_profiles"""

DUMMY_ENCODE_MANY_CATEGORIES = f"""
WITH dummies AS (
    SELECT *, (row_number() OVER (ORDER BY column_name = 'channel', x) - 1)::INT AS place
    FROM {_dummy_categories_sql("purchases", ("city", "channel"))})
SELECT purchase_id, [p FOR p IN [a.place, b.place] IF p IS NOT NULL] AS positions,
       (SELECT count(*)::INT FROM dummies) AS n_dummies
FROM purchases
LEFT JOIN dummies a ON a.column_name = 'city' AND a.x = city
LEFT JOIN dummies b ON b.column_name = 'channel' AND b.x = channel"""

PROBLEM_TYPE = f"""
WITH counts AS (SELECT count(DISTINCT COLUMNS(*)) FROM {cast_to_double("activity_wide", ACTIVITY_NUMERIC_COLUMNS)})
SELECT column_name, if(column_name IN {ACTIVITY_TEXT_COLUMNS} OR n <= 10, 'classification', 'regression') AS problem
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n)"""

APPLY_FITTED_PREPROCESSING = f"""
WITH profiles AS {cast_to_double("customer_profiles", NUMERIC_ATTRIBUTES)},
filled AS (SELECT {format_per_column("coalesce({c}, median({c}) OVER ()) AS {c}", NUMERIC_ATTRIBUTES)} FROM profiles),
dummies AS {_dummy_categories_sql("profiles", TEXT_ATTRIBUTES)}
SELECT update_id, customer_id, {format_per_column(_AS_IN_TRAINING, NUMERIC_ATTRIBUTES)}, {_SET_DUMMIES}
FROM {cast_to_double(DISTINCT_UPDATES, NUMERIC_ATTRIBUTES)}"""

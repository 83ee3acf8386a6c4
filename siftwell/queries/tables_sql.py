"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Sequence

from siftwell.queries.tables import MEASURES

ACTIVITY_MEASURE_COLUMNS = (
    *(
        f"{metric}_m{month:02d}"
        for metric in ("visits", "spend")
        for month in range(1, 13)
    ),
    *(
        "basket_gross",
        "basket_net",
        "offer_share",
        "full_price_share",
        "loyalty_points",
        "returns_n",
        "complaints_n",
    ),
    *(
        "balance",
        "synced_epoch",
        "app_minutes",
        "phone_minutes",
        "trial_days",
        "survey_score",
        "fee_rate",
    ),
    *("layout_version", "legacy_score"),
)
ACTIVITY_NUMERIC_COLUMNS = ("customer_id", *ACTIVITY_MEASURE_COLUMNS)
ACTIVITY_TEXT_COLUMNS = ("account_ref", "source_system", "plan")
ACTIVITY_COLUMNS = (
    "customer_id",
    *ACTIVITY_TEXT_COLUMNS,
    "opted_in",
    *ACTIVITY_MEASURE_COLUMNS,
)
PURCHASE_NUMERIC_COLUMNS = ("purchase_id", "customer_id", *MEASURES)
PURCHASE_TEXT_COLUMNS = ("date", "city", "channel", "note")
EXPORT_COLUMNS = (
    "ref",
    "amount",
    "quantity",
    "discount",
    "date",
    "city",
    "flag",
    "note",
)


def format_per_column(
    template: str, columns: Sequence[str], separator: str = ", "
) -> str:
    """Substitute each column name for ``{c}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("{c}", column) for column in columns)


def number(column: str) -> str:
    """Cast a column to double, mapping NaN to null. Uses ``isnan`` because Parquet statistics prune NaN comparisons."""
    return f"if(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def cast_to_double(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that casts ``columns`` to double, mapping NaN to null."""
    return f"(SELECT * REPLACE ({format_per_column(number('{c}') + ' AS {c}', columns)}) FROM {table})"


def cells(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that unpivots ``columns`` into ``(column_name, x)`` rows, keeping nulls and other columns."""
    return f"(FROM {table} UNPIVOT INCLUDE NULLS (x FOR column_name IN ({', '.join(columns)})))"


def unpivot_numeric(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that casts numeric columns to double and unpivots them with :func:`cells`."""
    return cells(cast_to_double(table, columns), columns)


def statistics(table: str, by: str = "column_name") -> str:
    """Build a subquery that computes summary statistics of ``x`` per group."""
    return f"""(
    SELECT {by}, count(*) AS n_rows, count(x) AS n, avg(x) AS mean, min(x) AS min_value, max(x) AS max_value,
           if(count(x) > 1 AND min(x) = max(x), 0, stddev_samp(x - lowest)) AS std,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
           count(*) FILTER (x = 0) AS zeros, count(*) FILTER (x < 0) AS negative_values
    FROM (SELECT *, min(x) OVER (PARTITION BY {by}) AS lowest FROM {table})
    GROUP BY {by})"""


def parse_timestamp(expr: str) -> str:
    """Build an expression that parses a timestamp, yielding null unless it round-trips to the input string."""
    ts = f"try_cast({expr} AS TIMESTAMP)"
    return f"if({expr} IN (strftime({ts}, '%Y-%m-%d'), strftime({ts}, '%Y-%m-%d %H:%M:%S')), {ts}, NULL)"


def date_parts(ts: str) -> str:
    """Build a select list that extracts ``year``, ``month`` and ``day_of_week`` from a timestamp."""
    return f"year({ts})::INT AS year, month({ts})::INT AS month, (isodow({ts}) - 1)::INT AS day_of_week"


def is_integer(expr: str) -> str:
    """Build a predicate that checks whether a string is a valid 64-bit integer."""
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS BIGINT) IS NOT NULL)"


def is_decimal(expr: str) -> str:
    """Build a predicate that checks whether a string is a finite decimal number."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(regexp_full_match({expr}, '{pattern}') AND coalesce(isfinite(try_cast({expr} AS DOUBLE)), false))"


def is_boolean(expr: str) -> str:
    """Build a predicate that checks whether a string is ``true`` or ``false``, ignoring case."""
    return f"(lower({expr}) IN ('true', 'false'))"


PURCHASES = cast_to_double("purchases", ("amount", "discount"))
DISTINCT_UPDATES = "(SELECT DISTINCT ON (update_id) * FROM customer_updates)"

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

# One row per export line, with its string fields ``f`` and validation flags ``is_record``, ``well_formed``, ``good``.
EXPORT_LINES = f"""(
    SELECT *, is_record AND well_formed
              AND (f[2] IS NULL OR {is_decimal("f[2]")}) AND (f[3] IS NULL OR {is_integer("f[3]")})
              AND (f[4] IS NULL OR {is_decimal("f[4]")}) AND (f[7] IS NULL OR {is_boolean("f[7]")}) AS good
    FROM (
        SELECT file_name, line, line NOT IN ('', '{",".join(EXPORT_COLUMNS)}') AS is_record,
               regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{0,7}}') AS well_formed,
               [if(text IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None'), NULL, text)
                FOR text IN [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
                             FOR raw IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)]] AS f
        FROM raw_csv_lines))"""

VALID_RECORDS = f"""(
    SELECT file_name, f[1] AS ref, try_cast(f[2] AS DOUBLE) AS amount, try_cast(f[3] AS BIGINT) AS quantity,
           try_cast(f[4] AS DOUBLE) AS discount, f[5] AS date, f[6] AS city, lower(f[7]) = 'true' AS flag, f[8] AS note
    FROM {EXPORT_LINES} WHERE good)"""

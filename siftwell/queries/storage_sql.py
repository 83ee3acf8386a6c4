"""DuckDB reference SQL for the storage queries."""

from siftwell.queries.tables_sql import (
    EXPORT_COLUMNS,
    EXPORT_LINES,
    VALID_RECORDS,
    PURCHASE_TEXT_COLUMNS,
    PURCHASES,
    format_per_column,
    is_boolean,
    is_decimal,
    is_integer,
    cast_to_double,
)

VALIDATE_CSV_DELIVERIES = f"""
WITH records AS (SELECT *, {format_per_column("({c} IS NULL)::INT", EXPORT_COLUMNS, " + ")} AS gaps FROM {VALID_RECORDS}),
of_good AS (
    SELECT file_name, sum(gaps)::BIGINT AS cells, count(*) FILTER (gaps > 0) AS incomplete,
           count(*) - count(DISTINCT records) AS repeats
    FROM records GROUP BY file_name),
of_all AS (
    SELECT file_name, count(*) FILTER (is_record) AS n_records, count(*) FILTER (is_record AND NOT good) AS n_bad
    FROM {EXPORT_LINES} GROUP BY file_name)
SELECT of_all.*, coalesce(cells, 0) AS n_missing_cells, coalesce(incomplete, 0) AS n_incomplete,
       coalesce(repeats, 0) AS n_duplicates, n_bad = 0 AND n_missing_cells = 0 AND n_duplicates = 0 AS is_valid
FROM of_all LEFT JOIN of_good USING (file_name)"""

INFER_CSV_TYPES = f"""
WITH fields AS (
    SELECT file_name, place, is_record AND well_formed AS used, if(used, f[place], NULL) AS x
    FROM (SELECT *, unnest(range(1, 9)) AS place FROM {EXPORT_LINES}))
SELECT file_name, {list(EXPORT_COLUMNS)}[place] AS column_name, place::INT AS position,
       CASE count(x) WHEN 0 THEN 'double'
                     WHEN count(*) FILTER {is_integer("x")} THEN 'bigint'
                     WHEN count(*) FILTER {is_decimal("x")} THEN 'double'
                     WHEN count(*) FILTER {is_boolean("x")} THEN 'boolean' ELSE 'string' END AS inferred_type,
       count(*) FILTER (used) AS n_records, count(*) FILTER (used AND x IS NULL) AS n_missing
FROM fields GROUP BY file_name, place"""

SAVE_PROCESSED_CSV = f"""SELECT * REPLACE ({format_per_column("nullif({c}, '') AS {c}", PURCHASE_TEXT_COLUMNS)}) FROM {PURCHASES}"""

UPSERT_CUSTOMER_UPDATES = f"""
WITH latest AS (
    FROM (FROM customer_profiles UNION ALL BY NAME FROM customer_updates)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1)
SELECT l.* REPLACE (p.high_value_customer AS high_value_customer)
FROM {cast_to_double("latest", ("income", "spending_score", "years_as_customer"))} l
LEFT JOIN customer_profiles p USING (customer_id)"""

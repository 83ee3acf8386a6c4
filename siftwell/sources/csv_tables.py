"""CSV I/O for arbitrary headers: reads with an explicit or inferred schema, and lossless writes."""

import csv
import logging
from collections import Counter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwell.functions.cells import cells, unpivot_text
from siftwell.functions.columns import (
    aliased_exprs,
    nan_to_null,
    quoted,
    replace_columns,
)
from siftwell.functions.csv_fields import (
    ALL_MISSING_MARKERS,
    common_type,
    inferred_type_sql,
    null_if_missing_sql,
)
from siftwell.scratch import create_scratch_dir
from siftwell.sources import files
from siftwell.sources.exports import (
    LoadedRecords,
    field_names,
    read_lines,
    split_fields,
)
from siftwell.sources.tables import create_overwrite_writer, write_table

log = logging.getLogger(__name__)

# Escape quotes by doubling them, treat backslashes and whitespace as literals, and keep microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> int:
    """Write a directory of CSV files with headers, overwriting previous output, and return the row count.

    Missing values and empty strings are both written as empty fields, so empty strings read back as null.
    """
    output_df = nan_to_null(df)
    empty_value = ""
    if len(df.columns) == 1:
        # A single unquoted empty field would produce a blank line, which readers skip.
        output_df = replace_columns(
            output_df,
            {name: f"coalesce(string({quoted(name)}), '')" for name in df.columns},
        )
        empty_value = '""'
    observation = Observation()
    writer = create_overwrite_writer(
        output_df.observe(observation, *aliased_exprs(n="count(1)")), path
    )
    writer.options(**_CSV_OPTIONS, emptyValue=empty_value, lineSep="\n").csv(str(path))
    log.info("Wrote %d rows to %s", observation.get["n"], path)
    return observation.get["n"]


def read_typed_csv(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the output of :func:`write_csv`. Only empty fields become null; header or type mismatches fail."""
    files.require_path_exists(spark, path)
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "lineSep": "\n",
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return spark.read.options(**options).schema(schema).csv(str(path))


def read_csv(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV with schema inference. Missing-value markers such as ``NA`` become null.

    Each column gets the narrowest of bigint, double, boolean and string that fits all its values; dates stay strings.
    Each line is one record. Malformed records (invalid quoting or too many fields) raise an error unless
    ``quarantine_path`` is set, in which case they are written there. Mismatched headers across files also raise.

    With ``multiline``, quoted fields may contain line breaks. Each file is then read by a single task, and invalid
    quoting or a wrong field count always raises, because the next record boundary cannot be determined.
    """
    if multiline:
        return _read_multiline(spark, path)
    (valid_df, malformed_df), n_malformed = read_untyped_records(spark, path)
    if quarantine_path is not None:
        files.require_disjoint_paths(spark, quarantine_path, [path])
        write_table(
            malformed_df if n_malformed else malformed_df.limit(0), quarantine_path
        )
    elif n_malformed:
        file_name, line = malformed_df.first()
        raise ValueError(
            f"{n_malformed} records have broken quoting or too many fields, such as {line[:200]!r} in {file_name}; "
            "name a quarantine for them, or read with multiline if fields hold line breaks"
        )
    return valid_df


def read_untyped_records(spark: SparkSession, path: str) -> tuple[LoadedRecords, int]:
    """Return valid records with inferred types, malformed lines with their file names, and the malformed count.

    Type inference, record counting and per-file header validation share a single pass.
    """
    files.require_path_exists(spark, path)
    lines = read_lines(spark.read, path).filter("line != ''")
    header_row = lines.first()
    if header_row is None:
        raise ValueError(f"{path} holds no header")
    header = _parse_header(header_row.line)
    parsed_df = split_fields(lines, header, ALL_MISSING_MARKERS, header_row.line)
    fields = field_names(header)
    flags = {"_good": "_is_record AND _well_formed", "_bad": "_is_record AND NOT _good"}
    parsed_df = parsed_df.select("*", *aliased_exprs(**flags))

    cells_df = cells(
        parsed_df,
        [f"IF(_good, {name}, NULL)" for name in fields],
        "STRING",
        keep=["file_name", *flags],
    )
    type_expr = f"IF(count(_value) > 0, {inferred_type_sql('_value')}, NULL)"
    file_stats_df = cells_df.groupBy("file_name", "_position").agg(
        *aliased_exprs(
            type_name=type_expr,
            n_good="count_if(_good)",
            n_bad="count_if(_bad)",
            n_lines="count(1)",
        )
    )
    agg_exprs = aliased_exprs(
        types="collect_set(type_name)",
        n_good="sum(n_good)",
        n_bad="sum(n_bad)",
        other_header="min(file_name) FILTER (WHERE n_good + n_bad = n_lines)",
    )
    stats = sorted(file_stats_df.groupBy("_position").agg(*agg_exprs).collect())
    if stats[0].other_header is not None:
        raise ValueError(
            f"{stats[0].other_header} does not have the header of {header_row.file_name}"
        )
    log.info(
        "Read %d rows from %s; %d records are broken",
        stats[0].n_good,
        path,
        stats[0].n_bad,
    )
    casts = ", ".join(
        f"try_cast({name} AS {common_type(row.types)})"
        for name, row in zip(fields, stats, strict=True)
    )
    # inline() blocks predicate pushdown; each pushed-down filter would re-evaluate the parsing many times.
    valid_df = parsed_df.selectExpr(
        f"inline(IF(_good, array(struct({casts})), NULL))"
    ).toDF(*header)
    return (
        LoadedRecords(
            valid_df,
            parsed_df.filter("_bad").selectExpr("file_name", "line AS bad_line"),
        ),
        stats[0].n_bad,
    )


def stage_csv_as_parquet(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Stage the result of :func:`read_csv` in a scratch Parquet table, for jobs that scan their input repeatedly."""
    return write_table(
        read_csv(spark, path, quarantine_path, multiline),
        create_scratch_dir(spark, "parsed"),
    )


def _parse_header(header_line: str) -> list[str]:
    """Parse column names, appending the column index to empty or duplicate names as Spark's CSV reader does."""
    names = next(csv.reader([header_line]))
    counts = Counter(name.lower() for name in names)
    return [
        name if name and counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(names)
    ]


def _read_multiline(spark: SparkSession, path: str) -> DataFrame:
    files.require_path_exists(spark, path)
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
    )
    schema = reader.csv(str(path)).schema
    # Spark parses an unclosed quote as one long field, and cannot validate a header with an unnamed column.
    quotes = (
        read_lines(spark.read, path)
        .groupBy("file_name")
        .agg(F.sum(F.regexp_count("line", F.lit('"'))).alias("n"))
    )
    if unclosed := quotes.filter("n % 2 = 1").first():
        raise ValueError(f"{unclosed.file_name} has a quote that is never closed")
    has_unnamed_column = any(
        name == f"_c{position}" for position, name in enumerate(schema.names)
    )
    raw = reader.csv(str(path), schema, enforceSchema=has_unnamed_column)
    df = replace_columns(
        raw,
        {
            name: null_if_missing_sql(quoted(name), ALL_MISSING_MARKERS)
            for name in raw.columns
        },
    )
    inferred = (
        unpivot_text(df, df.columns)
        .groupBy("_position")
        .agg(F.expr(inferred_type_sql("_value")))
        .collect()
    )
    types = {df.columns[position]: type_name for position, type_name in inferred}
    return replace_columns(
        df,
        {
            name: f"CAST({quoted(name)} AS {type_name})"
            for name, type_name in types.items()
        },
    )

"""Parsing of raw CSV exports, where each line is one record and is validated independently.

Spark's CSV reader tolerates malformed quoting and accepts numbers such as ``1d``. Exports are therefore read as text
lines and parsed with built-in string functions, which also keeps files of any size splittable.

A field must either contain no double quotes or be enclosed in them, with embedded quotes doubled. A record is invalid
if it violates that rule, has more fields than the header or has a value that cannot be cast to its declared type.
Short records are padded with nulls. Empty lines and repeated headers are skipped.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from siftwell.functions.cells import cells, column_name
from siftwell.functions.columns import aliased_exprs, quoted, replace_columns, text_sql
from siftwell.functions.csv_fields import (
    MISSING_MARKERS,
    validate_csv_schema,
    inferred_type_sql,
    try_cast_sql,
    null_if_missing_sql,
)
from siftwell.sources import files
from siftwell.sources.tables import write_table

log = logging.getLogger(__name__)

# Possessive quantifiers prevent regex stack overflows on long fields.
_NEXT_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'

# Partition column that separates valid, typed records from quarantined ones.
STATUS_COLUMN = "record_status"


class LoadedRecords(NamedTuple):
    """Parsed exports: typed records in ``good``, and rejected lines with their ``file_name`` in ``bad``."""

    good: DataFrame
    bad: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Split a table written from :func:`with_status` into its valid and quarantined partitions."""
        valid_df = df.filter(f"{STATUS_COLUMN} = 'good'").drop(
            STATUS_COLUMN, "bad_line"
        )
        return cls(
            valid_df,
            df.filter(f"{STATUS_COLUMN} = 'quarantined'").select(
                "file_name", "bad_line"
            ),
        )


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all files under ``path`` into a batch or streaming DataFrame of ``file_name`` and ``line``."""
    # Spark reports URI-encoded file names. Escape "+" so that url_decode does not turn it into a space.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    lines = reader.text(str(path), recursiveFileLookup=True)
    return lines.select(file_name.alias("file_name"), F.col("value").alias("line"))


def split_fields(
    lines: DataFrame,
    header: Sequence[str],
    markers: Sequence[str] = MISSING_MARKERS,
    header_line: str | None = None,
) -> DataFrame:
    """Add ``_is_record``, ``_well_formed`` and one string column per field (``_0``, ``_1``, ...), null if missing."""
    quoted_split = f"regexp_extract_all(concat(line, ','), r'{_NEXT_FIELD_PATTERN}', 1)"
    fields = field_names(header)
    split_df = lines.selectExpr(
        "file_name",
        "line",
        f"""IF(contains(line, '"'), {quoted_split}, split(line, ',')) AS _fields""",
    ).selectExpr(
        "file_name",
        "line",
        f"line NOT IN ('', {text_sql(header_line or ','.join(header))}) AS _is_record",
        f"size(_fields) <= {len(header)} AND array_join(_fields, ',') = line AS _well_formed",
        *(
            f"get(_fields, {position}) AS {name}"
            for position, name in enumerate(fields)
        ),
    )
    unquote_template = """IF(startswith({0}, '"'), replace(substr({0}, 2, length({0}) - 2), '""', '"'), {0})"""
    unquoted_df = replace_columns(
        split_df, {name: unquote_template.format(name) for name in fields}
    )
    return replace_columns(
        unquoted_df, {name: null_if_missing_sql(name, markers) for name in fields}
    )


def field_names(header: Sequence[str]) -> list[str]:
    return [f"_{position}" for position in range(len(header))]


def parse_records(
    lines: DataFrame, schema: str | StructType, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Parse lines into one row per record, with ``file_name``, the typed fields and ``bad_line``.

    Invalid records have the raw line in ``bad_line`` and null in every field. For valid records, ``bad_line`` is null.
    """
    schema = validate_csv_schema(schema)
    fields = dict(zip(field_names(schema.names), schema, strict=True))
    casts = [
        f"{try_cast_sql(name, field.dataType.simpleString())} AS _typed{name}"
        for name, field in fields.items()
    ]
    type_checks = [f"({name} IS NULL OR _typed{name} IS NOT NULL)" for name in fields]
    field_exprs = [
        f"IF(_good, _typed{name}, NULL) AS {quoted(field.name)}"
        for name, field in fields.items()
    ]
    return (
        split_fields(lines, schema.names, markers)
        .filter("_is_record")
        .selectExpr("*", *casts)
        .selectExpr("*", f"_well_formed AND {' AND '.join(type_checks)} AS _good")
        # inline() blocks predicate pushdown; each pushed-down filter would re-evaluate the parsing many times.
        .selectExpr(
            "file_name",
            f"inline(array(struct({', '.join(field_exprs)}, IF(_good, NULL, line) AS bad_line)))",
        )
    )


def with_status(records: DataFrame) -> DataFrame:
    """Add the status column that routes each parsed record to the valid or quarantined partition."""
    return records.withColumn(
        STATUS_COLUMN, F.expr("IF(bad_line IS NULL, 'good', 'quarantined')")
    )


def load_exports(
    spark: SparkSession, path: str, schema: str | StructType, output_path: str
) -> LoadedRecords:
    """Parse the exports under ``path`` in one pass and write valid and quarantined records to ``output_path``."""
    files.require_path_exists(spark, path)
    files.require_disjoint_paths(spark, output_path, [path])
    counts = Observation()
    records = with_status(parse_records(read_lines(spark.read, path), schema))
    records = records.observe(
        counts, *aliased_exprs(good="count_if(bad_line IS NULL)", bad="count(bad_line)")
    )
    stored_df = write_table(records, output_path, partition_by=[STATUS_COLUMN])
    log.info(
        "Loaded %d records from %s and quarantined %d",
        counts.get["good"],
        path,
        counts.get["bad"],
    )
    return LoadedRecords.of(stored_df)


def infer_file_types(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Infer the narrowest type of each column per file, to detect schema drift between exports.

    All well-formed records are included, regardless of their values. Files with no records are also listed.
    """
    parsed_df = split_fields(lines, header).withColumn(
        "_counts", F.expr("_is_record AND _well_formed")
    )
    value_exprs = [f"IF(_counts, {name}, NULL)" for name in field_names(header)]
    agg_exprs = aliased_exprs(
        inferred_type=inferred_type_sql("_value"),
        n_records="count_if(_counts)",
        n_missing="count_if(_counts) - count(_value)",
    )
    return (
        cells(parsed_df, value_exprs, "STRING", keep=["file_name", "_counts"])
        .groupBy("file_name", "_position")
        .agg(column_name(header), *aliased_exprs(position="_position + 1"), *agg_exprs)
        .drop("_position")
    )


def validate_export_files(lines: DataFrame, schema: str | StructType) -> DataFrame:
    """Count each file's total and invalid records, and the missing values and duplicates among its valid records.

    Records are compared by their typed values. ``is_valid`` is true only if the file has none of these issues.
    """
    fields = [quoted(name) for name in validate_csv_schema(schema).names]
    record_counts_df = (
        parse_records(lines, schema)
        .groupBy("file_name", *fields, *aliased_exprs(_good="bad_line IS NULL"))
        .agg(
            *aliased_exprs(
                _n="count(1)",
                _gaps=" + ".join(f"int({name} IS NULL)" for name in fields),
            )
        )
    )
    file_stats_df = record_counts_df.groupBy("file_name").agg(
        *aliased_exprs(
            n_records="sum(_n)",
            n_bad="sum(_n) FILTER (WHERE NOT _good)",
            n_missing_cells="sum(_n * _gaps) FILTER (WHERE _good)",
            n_incomplete="sum(_n) FILTER (WHERE _good AND _gaps > 0)",
            n_duplicates="sum(_n - 1) FILTER (WHERE _good)",
        )
    )
    report_df = (
        lines.select("file_name")
        .distinct()
        .join(file_stats_df, "file_name", "left")
        .fillna(0)
    )
    return report_df.withColumn(
        "is_valid", F.expr("n_bad + n_missing_cells + n_duplicates = 0")
    )

"""CSV field parsing: missing-value markers, strict casts and type inference."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

# Field values that are treated as missing.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")
# Also includes the markers written by spreadsheets and C runtimes.
ALL_MISSING_MARKERS = (
    *MISSING_MARKERS,
    *(
        "#N/A",
        "#N/A N/A",
        "#NA",
        "<NA>",
        "-NaN",
        "-nan",
        "1.#IND",
        "-1.#IND",
        "1.#QNAN",
        "-1.#QNAN",
    ),
)

# The accepted format for each type, narrowest type first. A cast alone would also accept " 1", "1d" or "yes".
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
}


def null_if_missing_sql(expr: str, markers: Sequence[str]) -> str:
    """Return SQL that converts missing-value markers to null."""
    markers_sql = ", ".join(f"'{marker}'" for marker in markers)
    return f"IF({expr} IN ({markers_sql}), NULL, {expr})"


def try_cast_sql(expr: str, type_name: str) -> str:
    """Return SQL that strictly casts a string expression to the given type, with null for invalid values."""
    if type_name == "string":
        return expr
    cast_sql = f"try_cast({expr} AS {type_name})"
    is_valid_sql = rf"{expr} RLIKE r'\A{TYPE_PATTERNS[type_name]}\z'"
    if type_name == "double":
        is_valid_sql += f" AND abs({cast_sql}) < double('inf')"
    return f"IF({is_valid_sql}, {cast_sql}, NULL)"


def inferred_type_sql(expr: str) -> str:
    """Return a SQL aggregate that infers the narrowest type for all non-null values; ``double`` if there are none."""
    cases = " ".join(
        f"WHEN count({try_cast_sql(expr, name)}) = count({expr}) THEN '{name}'"
        for name in TYPE_PATTERNS
    )
    return f"CASE WHEN count({expr}) = 0 THEN 'double' {cases} ELSE 'string' END"


def common_type(type_names: Sequence[str]) -> str:
    """Return the narrowest common type, or ``double`` if ``type_names`` is empty."""
    if len(set(type_names)) == 1:
        return type_names[0]
    return "double" if set(type_names) <= {"bigint", "double"} else "string"


def validate_csv_schema(schema: str | StructType) -> StructType:
    """Parse a schema for raw CSV and check that it uses only supported types."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    for field in parsed_schema:
        if field.dataType.simpleString() not in (*TYPE_PATTERNS, "string"):
            raise ValueError(
                f"Column {field.name!r} must be bigint, double, boolean or string"
            )
    return parsed_schema

"""Small tables with the standard schemas and edge-case values, each split across three files.

All values, including the malformed CSV lines, are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import NAN, get_data_dir

TEXTS = [
    *(
        "",
        " ",
        "a",
        "A",
        "a ",
        " a",
        "NA",
        "null",
        "*",
        "#1",
        "it's",
        "${x}",
        "`",
        "é",
        "é",
        "￮",
        "😀",
    ),
    *(
        '"',
        '""',
        'say "hi", twice',
        "end\\",
        '\\"',
        "\t",
        "two\nlines",
        "cr\r",
        "crlf\r\nend",
        "long " * 6000,
    ),
]
DATES = [
    *(
        "2024-01-01",
        "2024-02-29",
        "2023-02-29",
        "2024-03-1",
        "31/12/2023",
        " 2024-01-01",
        "2024-01-01\n",
        "",
    ),
    *(
        "2024-03-31 02:30:00",
        "2024-01-07 23:59:59",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
    ),
    "2024-01-01T10:00:00",
    *(
        "0001-01-01",
        "1582-10-10",
        "9999-12-31 23:59:59",
        "0000-00-00",
        "2024-13-05",
        "２０２４-01-01",
    ),
]
DOUBLES = [
    NAN,
    0.0,
    -0.0,
    0.1,
    0.1,
    1.5,
    2.25,
    -7.125,
    60.0,
    61.0,
    1e-9,
    1 / 3,
    55000.0,
    55000.5,
]
INTEGERS = [0, 0, 1, 2, 3, 15, 16, -4, 900]

HEADER = "ref,amount,quantity,discount,date,city,flag,note"
CSV_FIELD_VALUES = [
    ["r1", '"r1"', "r2", "", '"r,3"', " r4"],
    [
        "1.50",
        "1.5",
        '"1.5"',
        "0",
        "-0",
        ".5",
        "5.",
        "+2e1",
        "900",
        "NA",
        "",
        '"12,50"',
        "1d",
        "1e999",
        "Infinity",
    ],
    ["1", "2", "+3", "007", "2", "3", "null", '""', "1.0", "9223372036854775808", " 1"],
    ["0", "0", "0.25", "None", "nan"],
    [*(date for date in DATES if "\n" not in date), '"2024-01-01"'],
    ['"Upper, Town"', "Ünter", "N/A", '"n/a"', "na", '""""', "back\\", '"back\\"'],
    ["true", "TRUE", "False", '"false"', "NULL", "true", "false", "yes"],
    [
        "",
        "",
        "ok",
        '"a ""b"" c"',
        '"' + 'x""' * 9000 + '"',
        '"open',
        'mid"dle',
        '"closed"late',
        "one,too many",
    ],
]

NON_NULL_COLUMNS = {
    *(
        "purchase_id",
        "loaded_at",
        "update_id",
        "updated_at",
        "case_id",
        "model_name",
        "scored_at",
        "entry_id",
    ),
    *("logged_at", "experiment_name", "high_value_customer", "l_orderkey"),
}
TABLES_WITH_UNIQUE_KEY = {
    "customer_profiles",
    "customer_updates",
    "activity_wide",
    "experiment_runs",
    "orders",
}
TABLES_WITH_DUPLICATES = {
    "purchases",
    "customer_updates",
    "class_predictions",
    "value_predictions",
    "lineitem",
}
TRAINING_TABLES = ("segment_training", "spend_training")
SPECIAL_VALUES = {
    "date": DATES,
    "high_value_customer": [0, 0, 1],
    "model_name": ["m", "m", "m", "M", "", "solo", "other"],
    "experiment_name": ["e", "E", ""],
    "name": ["accuracy", "mse", "mse", "MSE", "f1"],
    "legacy_score": [NAN],
    "source_system": [None],
    "gender": ["only"],
    "fee_rate": [0.1],
    "years_as_customer": [2.5],
    "synced_epoch": [1735600000 + second for second in range(11)],
}


def _random_value(rng: random.Random, field: pa.Field):
    if field.name not in NON_NULL_COLUMNS and rng.random() < 0.1:
        return None
    if field.name in SPECIAL_VALUES:
        return rng.choice(SPECIAL_VALUES[field.name])
    if pa.types.is_list(field.type):
        return [
            _random_value(rng, field.type.value_field) for _ in range(rng.randrange(4))
        ]
    if pa.types.is_struct(field.type):
        return {subfield.name: _random_value(rng, subfield) for subfield in field.type}
    if pa.types.is_timestamp(field.type):
        return datetime(2024, 1, 31, 23, 59, 59, 999999) + timedelta(
            rng.choice([0, 60]), 0, rng.randrange(2)
        )
    values_by_type = {
        pa.string(): TEXTS,
        pa.float64(): DOUBLES,
        pa.bool_(): [True, False],
    }
    return rng.choice(values_by_type.get(field.type, INTEGERS))


def _rows(rng: random.Random, table_name: str, schema: pa.Schema) -> list[dict]:
    rows = [
        {field.name: _random_value(rng, field) for field in schema} for _ in range(150)
    ]
    for i, row in enumerate(rows):
        if table_name in TABLES_WITH_UNIQUE_KEY:
            row[schema.names[0]] = i - 5
        if table_name == "customer_updates":
            row["customer_id"] = rng.choice(INTEGERS)
    return rows + (
        [rows[0]] * 70 + rows[:20] if table_name in TABLES_WITH_DUPLICATES else []
    )


def _export_lines(rng: random.Random) -> list[dict]:
    records = [
        ",".join(
            rng.choice(values)
            for values in CSV_FIELD_VALUES[: rng.choice([1, 3, 8, 8, 8])]
        )
        for _ in range(500)
    ]
    exports = {
        "a b+c%20=é.csv": [
            *records[:400],
            "",
            HEADER,
            ",,,,,,,",
            ",,,,,,,,",
            " ",
            '"',
            *records[:30],
        ],
        "2024": records[350:],
        "only header.csv": [],
        "valid.csv": ["r,1,1,1,2024-01-01,7,true,FALSE"],
    }
    lines = [
        (name, *line)
        for name, content in exports.items()
        for line in enumerate([HEADER, *content], start=1)
    ]
    return [
        dict(zip(("line_id", "file_name", "line_no", "line"), (i, *line)))
        for i, line in enumerate(lines)
    ]


def _training_rows(table_name: str) -> list[dict]:
    """Return training rows with very large IDs, one-third duplicates, NaNs and constant, collinear and null columns."""
    rows = pq.read_table(f"{get_data_dir('sf0.001')}/{table_name}.parquet").to_pylist()
    for i, row in enumerate(rows):
        row.update(rows[0] if i % 3 == 0 else {})
        row.update(
            row_id=(i - 50) * 10**16,
            tenure=0.1,
            offer_use=2 * row["web_share"],
            plan=None,
        )
    rows[1]["recency"], rows[2]["channel"] = NAN, "only once"
    rows[4]["target"] = "" if table_name == "segment_training" else NAN
    return rows


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    for name in [
        *sorted({"raw_csv_lines", *TABLES_WITH_UNIQUE_KEY, *TABLES_WITH_DUPLICATES}),
        *TRAINING_TABLES,
    ]:
        schema = pq.read_schema(
            f"{get_data_dir('sf0.001')}/{name}.parquet"
        ).remove_metadata()
        if name in TRAINING_TABLES:
            rows = _training_rows(name)
        else:
            rows = (
                _export_lines(rng)
                if name == "raw_csv_lines"
                else _rows(rng, name, schema)
            )
        rng.shuffle(rows)
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], schema),
                folder / f"{name}.parquet/{part}.parquet",
            )
    return str(folder)

"""Shared schemas, column lists and readers for the retail tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.csv_fields import ALL_MISSING_MARKERS
from siftwell.sources.exports import parse_records
from siftwell.sources.tables import read_table

# Numeric purchase columns, excluding IDs.
MEASURES = ("amount", "quantity", "discount")

# Continuous features shared by both training tables.
BEHAVIOUR_FEATURES = (
    "recency",
    "frequency",
    "basket_value",
    "tenure",
    "offer_use",
    "return_rate",
    "web_share",
    "support_calls",
)

EXPORT_SCHEMA = "ref string, amount double, quantity bigint, discount double, date string, city string, flag boolean, note string"
DELIVERY_SCHEMA = (
    "ref string, amount double, weight_g double, quantity bigint, date string, city string, carrier string, "
    "express boolean, outcome string, rating bigint"
)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the parcel delivery exports, including duplicates."""
    records = parse_records(
        read_table(spark, data_dir, "delivery_csv_lines"),
        DELIVERY_SCHEMA,
        ALL_MISSING_MARKERS,
    )
    return records.filter("bad_line IS NULL").drop("file_name", "bad_line")


def read_distinct_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer updates, deduplicated by ``update_id``."""
    return read_table(spark, data_dir, "customer_updates").dropDuplicates(["update_id"])


def split_into_two_batches(
    df: DataFrame, sequence_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into two consecutive batches at the mean of ``sequence_col``, which must not contain nulls."""
    in_first_batch = F.col(sequence_col) <= (
        df.agg(F.avg(sequence_col)).first()[0] or 0
    )
    return df.filter(in_first_batch), df.filter(~in_first_batch)

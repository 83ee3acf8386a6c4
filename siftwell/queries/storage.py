"""Storage queries: CSV validation, CSV export and customer table upserts."""

from pyspark.sql import DataFrame, SparkSession

from siftwell.functions.csv_fields import validate_csv_schema
from siftwell.plans import customers
from siftwell.queries.tables import EXPORT_SCHEMA, split_into_two_batches
from siftwell.scratch import create_scratch_dir
from siftwell.sources import csv_tables, exports
from siftwell.sources.tables import read_table


def validate_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming CSV export, counting invalid records, missing values and duplicates."""
    return exports.validate_export_files(
        read_table(spark, data_dir, "raw_csv_lines"), EXPORT_SCHEMA
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each CSV export to detect schema mismatches between files."""
    return exports.infer_file_types(
        read_table(spark, data_dir, "raw_csv_lines"),
        validate_csv_schema(EXPORT_SCHEMA).names,
    )


def save_processed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchases to CSV and read them back."""
    purchases = read_table(spark, data_dir, "purchases")
    output_dir = create_scratch_dir(spark, "purchases-csv")
    csv_tables.write_csv(purchases, output_dir)
    return csv_tables.read_typed_csv(spark, output_dir, purchases.schema)


def upsert_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into the customer table in two consecutive batches and return the result."""
    profiles = read_table(spark, data_dir, "customer_profiles")
    table = customers.init_customer_table(
        profiles, create_scratch_dir(spark, "customers")
    )
    for updates in split_into_two_batches(
        read_table(spark, data_dir, "customer_updates"), "update_id"
    ):
        customers.merge_updates(table, updates)
    return table.read()

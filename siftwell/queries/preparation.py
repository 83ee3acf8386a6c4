"""Feature engineering queries: scaling, derived columns, dummy encoding and data splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.columns import column, numeric_columns
from siftwell.models import dataset, target
from siftwell.models.features import FeatureEncoder
from siftwell.operators import features, scaling, splitting
from siftwell.operators.encoding import CategoryIndex, DummyEncoder
from siftwell.plans.customers import LABEL, NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES
from siftwell.queries.tables import MEASURES, read_distinct_updates
from siftwell.scratch import create_scratch_dir
from siftwell.sources.tables import read_table, create_small_dataframe


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the activity measures to mean 0 and standard deviation 1."""
    activity = read_table(spark, data_dir, "activity_wide")
    measures = numeric_columns(activity, exclude=["customer_id", "synced_epoch"])
    return scaling.scale(
        activity.select("customer_id", *measures), measures, "standard"
    )


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases with their measures min-max scaled to [0, 1]."""
    return scaling.scale(read_table(spark, data_dir, "purchases"), MEASURES, "minmax")


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's raw date string, parsed timestamp, year, month and day of week."""
    dates = read_table(spark, data_dir, "purchases").selectExpr(
        "purchase_id", "date AS date_text", "date"
    )
    return features.add_date_features(features.report_unparsable_dates(dates))


def derive_high_value_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the rule-based high-value flag for each customer update."""
    updates = read_table(spark, data_dir, "customer_updates")
    return features.flag_high_value(updates).select("update_id", "customer_id", LABEL)


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of each customer's active dummy columns and the total number of dummy columns."""
    customers = read_table(spark, data_dir, "customer_profiles")
    encoder = DummyEncoder.fit(customers, TEXT_ATTRIBUTES)
    dummies = zip(encoder.column_names(customers), encoder.names, strict=True)
    active_names = F.array(
        *(F.when(column(dummy_col), name) for dummy_col, name in dummies)
    ).cast("array<string>")
    return encoder.transform(customers).select(
        "customer_id",
        F.array_compact(active_names).alias("set_dummies"),
        F.lit(len(encoder.names)).alias("n_dummies"),
    )


def dummy_encode_many_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each purchase's city and channel as sparse indices into thousands of dummy variables."""
    purchases = read_table(spark, data_dir, "purchases")
    index = CategoryIndex.fit(purchases, ["city", "channel"])
    return index.transform(purchases).select(
        "purchase_id", "positions", F.lit(index.size).alias("n_dummies")
    )


def problem_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each activity column, taken as a target, calls for classification or regression."""
    problem_types = target.infer_problem_types(
        read_table(spark, data_dir, "activity_wide")
    )
    return create_small_dataframe(
        spark, problem_types.items(), "column_name string, problem string"
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random train/test split of the spending rows, holding out exactly 20%."""
    return splitting.train_test_split(
        read_table(spark, data_dir, "spend_training").select("row_id"), ["row_id"]
    )


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible train/test split of the customers, stratified by the high-value label."""
    labels = read_table(spark, data_dir, "customer_profiles").select(
        "customer_id", F.col(LABEL).alias("label")
    )
    return splitting.train_test_split(labels, ["customer_id"], stratify_by="label")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled segment rows to five equal-sized, stratified cross-validation folds."""
    labelled_df = (
        read_table(spark, data_dir, "segment_training")
        .select("row_id", "target")
        .dropna()
    )
    return splitting.assign_folds(
        labelled_df, ["row_id"], folds=5, stratify_by="target"
    )


def inject_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out exactly 5% of basket values and 3% of frequencies in the segment rows to test imputation."""
    segments = read_table(spark, data_dir, "segment_training").select(
        "row_id", "basket_value", "frequency", "target"
    )
    return splitting.inject_nulls(
        segments, ["row_id"], {"basket_value": 0.05, "frequency": 0.03}
    )


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment rows as feature arrays with their target and stratified split assignment."""
    segments = read_table(spark, data_dir, "segment_training")
    return dataset.prepare_training_data(
        segments, "target", key=["row_id"]
    ).feature_table()


def apply_fitted_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess customer updates using saved medians, scaling parameters and categories fitted on the profiles."""
    path = f"{create_scratch_dir(spark, 'preparation')}/encoder.json"
    profiles = read_table(spark, data_dir, "customer_profiles")
    FeatureEncoder.fit(
        profiles, [*NUMERIC_ATTRIBUTES, *TEXT_ATTRIBUTES], "median", standardise=True
    ).save(spark, path)
    return (
        FeatureEncoder.load(spark, path)
        .prepare(read_distinct_updates(spark, data_dir))
        .drop("updated_at")
    )

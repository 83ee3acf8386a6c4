"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, redact PII and mix sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of tables described in
:mod:`siftwell.llm.queries`. Extra columns pass through every stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.decontamination import drop_contaminated
from siftwell.llm.jaccard import drop_near_duplicates
from siftwell.llm.pii import PiiModel
from siftwell.llm.queries import TOXIC_FROM, fit_toxicity_model, plan_training_mix
from siftwell.scratch import create_scratch_dir
from siftwell.sources.tables import read_table, write_table


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return fit_toxicity_model(spark, sf_dir).drop_toxic(docs, TOXIC_FROM)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. All rows and null values are preserved."""
    redacted_df = PiiModel.without_annotations(spark).redact(docs)
    char_count = F.when(
        F.col("n_chars").isNotNull(), F.coalesce(F.length("text"), "n_chars")
    )
    return redacted_df.withColumn("n_chars", char_count)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size. ``copy`` indexes the copies of each document."""
    return plan_training_mix(docs).documents()


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``, writing each stage to the shared scratch directory."""
    scratch_dir = create_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs

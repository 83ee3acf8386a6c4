"""Queries that apply the corpus operators to a directory of tables, each returning one row per input row.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.decontamination import find_contamination
from siftwell.llm.embeddings import link_embeddings
from siftwell.llm.jaccard import JaccardJoin
from siftwell.llm.license_catalog import builtin_catalog
from siftwell.llm.licenses import scan_licenses
from siftwell.llm.mixing import TrainingMix, cycled_weights
from siftwell.llm.pii import PiiModel
from siftwell.llm.pii.candidates import RULE_BASED_KINDS
from siftwell.llm.suffixes import remove_repeats
from siftwell.llm.toxicity import ToxicityModel
from siftwell.llm.urls import (
    Rule,
    TemplateTree,
    longest_matching_rule,
    extract_host,
    is_thin_content,
    extract_path,
)
from siftwell.llm.warc import read_warc, write_warc
from siftwell.scratch import create_scratch_dir
from siftwell.sources.tables import read_table

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
TOXIC_FROM = 0.3


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the longest matching rule, falling back to its path template.

    Templates are fitted on all pages. A page is labeled bad if a rule blocks it or, when no rule matches, if it has
    thin content.
    """
    pages = read_table(spark, data_dir, "pages")
    matched_rule = longest_matching_rule(
        extract_host(F.col("url")), extract_path(F.col("url")), URL_RULES
    )
    is_bad = F.coalesce(
        matched_rule["verdict"] == "block", is_thin_content(F.col("html"))
    )
    return TemplateTree.fit(pages, is_bad).judge(pages, URL_RULES)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return JaccardJoin.prepare(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    ).components()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the rule-based spans."""
    spans_df = PiiModel.without_annotations(spark).find(
        read_table(spark, data_dir, "documents")
    )
    rule_based_spans = F.filter("spans", lambda span: span.certain)
    counts = [
        F.expr(
            f"bigint(size(filter(spans, s -> s.certain AND s.kind = '{k}'))) AS n_{k}"
        )
        for k in RULE_BASED_KINDS
    ]
    return spans_df.select(
        "doc_id",
        *counts,
        F.sha2(_format_spans(rule_based_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    counts = plan_training_mix(read_table(spark, data_dir, "documents")).counts()
    return counts.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and the benchmark items they match."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(concat_ws(',', sort_array(CAST(items AS ARRAY<STRING>))), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label at cosine similarity >= 0.98, and mark the first of each cluster as kept."""
    return link_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared scratch directory, read them back, and return each record's metadata."""
    warc_dir = create_scratch_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    digest = F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest")
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known licenses that each document matches or declares, and their most restrictive category."""
    licenses_df = scan_licenses(
        read_table(spark, data_dir, "documents"), builtin_catalog(spark)
    )
    return licenses_df.withColumn("licenses", F.concat_ws(",", "licenses"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those whose labels were held out from training."""
    scored_df = fit_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_insults",
        "n_threats",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that is duplicated in the corpus, and summarize the result for each document.

    Passages of 50 or more words shared with another document are counted even if they are too short to be removed.
    """
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400, shared_words=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(shared, 0L, (total, span) -> total + span.end - span.start) AS n_shared_words",
        "size(shared) > 0 AS shares_passage",
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on 75% of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def plan_training_mix(docs: DataFrame) -> TrainingMix:
    """Plan a mix 1.5x the corpus size, with source weights cycling through 3, 1, 2 and up to two copies per document."""
    return TrainingMix.plan(
        docs, cycled_weights(docs, [3, 1, 2]), total_share=1.5, max_copies=2
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _format_spans(spans: Column) -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
    )

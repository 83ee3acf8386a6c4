"""Recognising licences by the digest of their canonical text, in built-in functions only.

Two texts have the same canonical form if they differ only in case, white space, punctuation, comment marks, list
numbers, copyright lines or equivalent spellings. A single changed word makes another text, as it makes another licence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import require_columns
from siftwell.llm.license_catalog import CATEGORIES
from siftwell.llm.stored import join_materialized, materialize
from siftwell.llm.texts import select_id_and_text, text_or_empty

# Spellings that licences use interchangeably, as they read without punctuation: (variant, usual form).
EQUIVALENT_SPELLINGS = (
    ("acknowledgement", "acknowledgment"),
    ("authoris", "authoriz"),
    ("copyright owner", "copyright holder"),
    ("favour", "favor"),
    ("https", "http"),
    ("judgement", "judgment"),
    ("licenc", "licens"),
    ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"),
    ("organisation", "organization"),
    ("per cent", "percent"),
    ("programme", "program"),
    ("sub licens", "sublicens"),
    ("whilst", "while"),
)
# Comment marks and indentation at the start of a line.
_COMMENT_PREFIX = r"[ \t#*/;%!<>-]*+"
# A line that states who holds the copyright. Licence prose that wraps before the word "copyright" is not one.
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)[ \t]*+\d{4})[^\n]*+"
)
_BLANK_LINE = rf"\n{_COMMENT_PREFIX}\r?\n"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z])[.)](?=[ \t])"


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Look up each whole text, and each paragraph and line, in a catalog (``license``, ``category``, ``text``).

    Returns per document ``doc_id``, the ``digest`` of its whole canonical text, ``is_license`` if that is a known one,
    all ``licenses`` found in it, and a ``category``: the whole text's, else the most restrictive one, else null.
    Null, empty and punctuation-only texts match nothing. Rows that share an id, null included, give one row.
    """
    require_columns(catalog, ["license", "category", "text"])
    strictness = F.array_position(F.lit(list(CATEGORIES)), F.col("category")).cast(
        "int"
    )
    forms = catalog.select(
        "license",
        strictness.alias("strictness"),
        canonicalize_text(text_or_empty("text")).alias("form"),
    )
    by_digest = forms.filter("form != ''").groupBy(F.sha2("form", 256).alias("digest"))
    known = materialize(
        by_digest.agg(
            F.collect_set("license").alias("licenses"),
            F.max("strictness").alias("strictness"),
        )
    )

    bodies = select_id_and_text(docs, id_column, text_column).select(
        "doc_id", _strip_boilerplate(F.col("text")).alias("body")
    )
    paragraphs = F.when(
        F.col("body").rlike(_BLANK_LINE), F.split("body", _BLANK_LINE)
    ).otherwise(F.array())
    parts = F.posexplode_outer(
        F.concat(F.array("body"), paragraphs, F.split("body", "\n"))
    ).alias("number", "part")
    digest = F.sha2(_words(F.col("part")), 256).alias("digest")
    digests = bodies.select("doc_id", parts).select(
        "doc_id", F.expr("number = 0 AS is_whole"), digest
    )

    met = join_materialized(
        digests, known, ["digest"], "left", spread_by=["doc_id"]
    ).filter("is_whole OR licenses IS NOT NULL")
    deciding = F.expr(
        "coalesce(max(strictness) FILTER (WHERE is_whole), max(strictness))"
    )
    return met.groupBy("doc_id").agg(
        F.min(F.when(F.col("is_whole"), F.col("digest"))).alias("digest"),
        F.expr("bool_or(is_whole AND licenses IS NOT NULL) AS is_license"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("licenses")))).alias(
            "licenses"
        ),
        F.get(F.lit(list(CATEGORIES)), deciding - 1).alias("category"),
    )


def canonicalize_text(text: Column) -> Column:
    """The canonical form of a text: its words and numbers, in lower case and the usual spelling, with single blanks."""
    return _words(_strip_boilerplate(text))


def _strip_boilerplate(text: Column) -> Column:
    """The text in lower case, without copyright lines and list numbers."""
    lines = F.concat(F.lit("\n"), F.lower(text))
    return F.regexp_replace(
        lines, rf"\n{_COMMENT_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", "\n"
    )


def _words(body: Column) -> Column:
    form = F.trim(
        F.regexp_replace(
            F.replace(body, F.lit("&"), F.lit(" and ")), r"\P{javaLetterOrDigit}+", " "
        )
    )
    for variant, usual in EQUIVALENT_SPELLINGS:
        form = F.replace(form, F.lit(variant), F.lit(usual))
    return form

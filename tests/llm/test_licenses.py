"""Test which edits to a license text preserve its digest and which change it."""

import textwrap

import pytest
from pyspark.sql import functions as F

from siftwell.llm.license_catalog import builtin_catalog, read_catalog
from siftwell.llm.licenses import canonicalize_text, scan_licenses
from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents


@pytest.fixture(scope="module")
def wording(spark):
    untitled = builtin_catalog(spark).filter(F.col("text").startswith(" \n"))
    return {row.license: row.text for row in untitled.collect()}


def test_matches_licenses_by_full_text_paragraph_and_line(spark, wording, either_plan):
    mit, bsd = wording["MIT"], wording["BSD-3-Clause"]
    commented = textwrap.indent(
        "Copyright (c) 2020 A. Person\n" + textwrap.fill(mit, 31), " * "
    )
    bsd_variant = (
        bsd.replace("1.", "(a)")
        .replace("2.", "(b)")
        .replace("3.", "*")
        .replace("HOLDER OR", "OWNER OR")
    )
    cases = [
        (
            f"MIT Licence\r\n\r\n© 1999-2001 Someone\r\n\r\n{mit.upper()}",
            True,
            ["MIT"],
            "permissive",
        ),
        (f"/*\n{commented}\n */", True, ["MIT"], "permissive"),
        (
            mit.replace("sublicense", "sub-licence").replace('"', "“"),
            True,
            ["MIT"],
            "permissive",
        ),
        (bsd_variant, True, ["BSD-3-Clause"], "permissive"),
        (
            f"Copyright 2001 X\nAll rights reserved.\n{bsd}",
            True,
            ["BSD-3-Clause", "LicenseRef-Reserved"],
            "permissive",
        ),
        (mit.replace("free of charge", "for a fee"), False, [], None),
        (mit + " Not for commercial use.", False, [], None),
        (f"A tool.\n\n{wording['GPL-2.0']}\n\nUsage", False, ["GPL-2.0"], "copyleft"),
        (
            "A.\nReleased under MIT.\nLICENSED!! UNDER CC BY-NC 4.0",
            False,
            ["CC-BY-NC-4.0", "MIT"],
            "restricted",
        ),
        ("It is not licensed under the MIT License.", False, [], None),
        (
            "word " * 100_000 + "\n" * 5000 + "All rights reserved.",
            False,
            ["LicenseRef-Reserved"],
            "proprietary",
        ),
        *((text, False, [], None) for text in (None, "", "?!\n\n")),
    ]
    docs = documents(spark, [text for text, *_ in cases])
    result = scan_licenses(docs.union(docs), builtin_catalog(spark))
    assert_rows_equal(
        result.drop("digest"),
        [(doc_id, *expected) for doc_id, (_, *expected) in enumerate(cases)],
    )


def test_builtin_licenses_have_distinct_canonical_texts(spark):
    license_counts = (
        builtin_catalog(spark)
        .groupBy(canonicalize_text(F.col("text")))
        .agg(F.count_distinct("license").alias("n"))
    )
    assert license_counts.filter("n > 1").count() == 0


def test_reads_catalog_from_files(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use it\nas you like.")
    (tmp_path / "GPL-3.0.txt").write_text("A made-up stand-in.")
    docs = documents(spark, ["USE IT, as you like", "a made up stand in"])
    result = scan_licenses(docs, read_catalog(spark, tmp_path))
    assert_rows_equal(
        result.drop("digest"),
        [(0, True, ["House-1.0"], None), (1, True, ["GPL-3.0"], "copyleft")],
    )


def test_empty_tables(spark):
    assert scan_licenses(documents(spark, []), builtin_catalog(spark)).count() == 0
    result = scan_licenses(
        documents(spark, [(None, "text")]), builtin_catalog(spark).limit(0)
    )
    assert_rows_equal(result.drop("digest"), [(None, False, [], None)])

"""Filtering URLs by explicit rules and by a learned tree of path templates, in built-in functions only.

Each host has a tree with one level per path segment. On the way down

- numbers and identifiers become ``{number}`` and ``{id}``, and segments with few URLs become ``*``;
- sibling branches whose shares of bad pages do not differ beyond chance become one, so that their subtrees pool
  their labels: ``{alike:good}`` or ``{alike:bad}``.

A path's branches spell its template, such as ``/shop/{alike:bad}/{number}.html``. A template is rejected if its share
of bad pages, smoothed towards that of all pages, is high enough.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import column, require_choice, require_columns
from siftwell.llm.stored import MaterializedTable, join_materialized, materialize
from siftwell.llm.texts import ascii_lower

VERDICTS = ("allow", "block")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# A whole segment of 16 or more hexadecimal digits and dashes, as hashes and UUIDs are.
_IDENTIFIER = r"(?<=/)[0-9A-Fa-f-]{16,}+(?=[/.]|$)"
_NODE_KEY = ["host", "template"]


@dataclass(frozen=True)
class Rule:
    """A verdict for the paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        require_choice("verdict", self.verdict, VERDICTS)

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The ``rule`` and ``verdict`` of the longest rule that fits, or null. Of equally long ones the first counts."""
    choice = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        choice = choice.when(
            fits,
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
    return choice


def is_thin_content(html: Column, min_characters: int = 400) -> Column:
    """Whether a page shows next to no text outside its tags: a label that needs no annotator. Null for no page."""
    return F.length(F.regexp_replace(html, r"<[^<>]*+>", "")) < min_characters


@dataclass(frozen=True)
class TemplateTree:
    """The named branches of each level, and the smoothed share of bad pages of each template that has labels."""

    levels: Sequence[MaterializedTable]
    templates: MaterializedTable
    prior: float

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        is_bad: Column,
        url_column: str = "url",
        min_branch_urls: int = 5,
        max_z: float = 1.96,
        prior_strength: float = 4.0,
        max_depth: int = 6,
    ) -> Self:
        """Learn the trees from all pages; ``is_bad`` is null for a page without a label.

        A branch needs ``min_branch_urls`` to keep its name. It is merged unless a two-proportion test against its
        siblings on the same side of one half gives a statistic above ``max_z``. The share of all pages, or one half
        if that is less, counts like ``prior_strength`` labels. Whatever lies below ``max_depth`` is one branch, ``**``.
        """
        require_columns(pages, [url_column])
        if prior_strength <= 0:
            raise ValueError("prior_strength must be positive")
        url = column(url_column)
        shaped = pages.select(
            extract_host(url), _path_segments(extract_path(url)), is_bad
        ).toDF("host", "segments", "bad")
        counts = [
            F.count("*").alias("n_urls"),
            F.count("bad").alias("n_labels"),
            F.count_if("bad").alias("n_bad"),
        ]
        paths = materialize(
            shaped.groupBy("host", "segments").agg(*counts),
            depth=F.max(F.size("segments")),
            share=F.try_divide(F.sum("n_bad"), F.sum("n_labels")),
        )
        walked = paths.table.withColumn("template", F.lit(""))
        levels = []
        for depth in range(min(paths.totals["depth"] or 0, max_depth)):
            levels.append(_find_branches(walked, depth, min_branch_urls, max_z))
            walked = materialize(_descend(walked, depth, levels[-1])).table
        prior = min(paths.totals["share"] or 0.0, 0.5)
        purity = (F.col("n_bad") + prior * prior_strength) / (
            F.col("n_labels") + prior_strength
        )
        templates = _sum_counts(
            _finalize_templates(walked, len(levels)), _NODE_KEY
        ).withColumn("purity", purity)
        return cls(levels, materialize(templates), prior)

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[Rule] = (),
        min_purity: float = 0.8,
        id_column: str = "page_id",
        url_column: str = "url",
    ) -> DataFrame:
        """For each row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and its ``purity``.

        The verdict is the fitting rule's; without one it is ``block`` from ``min_purity`` up. A null URL, or one
        without ``://``, has an empty host and path. An unknown template has the prior for its purity.
        """
        require_columns(pages, [id_column, url_column])
        url = column(url_column)
        rows = pages.select(
            column(id_column).alias("page_id"),
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
        )
        walked = rows.withColumns(
            {"segments": _path_segments(F.col("path")), "template": F.lit("")}
        )
        for depth, level in enumerate(self.levels):
            walked = _descend(walked, depth, level)
        placed = _finalize_templates(walked, len(self.levels))
        scored = join_materialized(
            placed,
            self.templates,
            _NODE_KEY,
            "left",
            spread_by=["page_id", "path"],
            count="n_urls",
        )
        purity = F.coalesce("purity", F.lit(self.prior))
        rule = longest_matching_rule(F.col("host"), F.col("path"), rules)
        verdict = F.coalesce(
            rule["verdict"], F.when(purity >= min_purity, "block").otherwise("allow")
        )
        decision = [
            rule["rule"].alias("rule"),
            verdict.alias("verdict"),
            "template",
            purity.alias("purity"),
        ]
        return scored.select("page_id", "host", "path", *decision)


def _path_segments(path: Column) -> Column:
    shaped = F.regexp_replace(
        F.regexp_replace(path, _IDENTIFIER, "{id}"), "[0-9]+", "{number}"
    )
    return F.array_remove(F.split(shaped, "/"), "")


def _with_next_segment(walked: DataFrame, depth: int) -> DataFrame:
    """Add each path's next ``segment``, which is empty if the path has ended."""
    return walked.withColumn("segment", F.coalesce(F.get("segments", depth), F.lit("")))


def _sum_counts(counted: DataFrame, key: Sequence[str]) -> DataFrame:
    return counted.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in ("n_urls", "n_labels", "n_bad"))
    )


def _find_branches(
    walked: DataFrame, depth: int, min_urls: int, max_z: float
) -> MaterializedTable:
    """The ``branch`` of every segment at this depth that has enough URLs under its node."""
    large = _sum_counts(
        _with_next_segment(walked, depth), [*_NODE_KEY, "segment"]
    ).filter(F.col("n_urls") >= min_urls)
    side = F.expr(
        "CASE WHEN n_labels = 0 OR segment = '' THEN '' WHEN 2 * n_bad > n_labels THEN 'bad' ELSE 'good' END"
    )
    branches = materialize(large.withColumn("side", side)).table
    totals = [
        F.count("*").alias("n"),
        F.sum("n_labels").alias("pool_labels"),
        F.sum("n_bad").alias("pool_bad"),
    ]
    pools = materialize(branches.groupBy(*_NODE_KEY, "side").agg(*totals))
    pooled = join_materialized(
        branches, pools, [*_NODE_KEY, "side"], spread_by=["segment"], count="n"
    )

    n_labels = F.col("n_labels")
    share = F.try_divide("pool_bad", "pool_labels")
    variance = (
        n_labels
        * share
        * (1 - share)
        * (1 - F.try_divide(n_labels, F.col("pool_labels")))
    )
    within_chance = F.pow(F.col("n_bad") - n_labels * share, 2) <= max_z**2 * variance
    alike = (F.col("side") != "") & (F.col("n") > 1) & within_chance
    branch = F.when(alike, F.format_string("{alike:%s}", "side")).otherwise(
        F.col("segment")
    )
    return materialize(
        pooled.select(
            *_NODE_KEY,
            "segment",
            branch.alias("branch"),
            F.col("n_urls").alias("branch_urls"),
        )
    )


def _descend(walked: DataFrame, depth: int, level: MaterializedTable) -> DataFrame:
    """Extend each ``template`` by the branch that its path takes at this depth."""
    key = [*_NODE_KEY, "segment"]
    met = join_materialized(
        _with_next_segment(walked, depth),
        level,
        key,
        "left",
        spread_by=walked.columns,
        count="branch_urls",
    )
    step = F.when(F.col("segment") != "", F.coalesce("branch", F.lit("*")))
    return met.withColumn("template", F.concat_ws("/", "template", step)).select(
        walked.columns
    )


def _finalize_templates(walked: DataFrame, depth: int) -> DataFrame:
    template = F.concat_ws("/", "template", F.when(F.size("segments") > depth, "**"))
    return walked.withColumn(
        "template", F.when(F.size("segments") == 0, "/").otherwise(template)
    )

"""A toxicity model that learns its insult lexicon and score calibration from labelled texts and scores a corpus."""

import math
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from typing import Self

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import column, require_columns
from siftwell.functions.draws import DEFAULT_SEED, seeded_hash, is_in_sample
from siftwell.llm.calibration import fit_logistic_regression
from siftwell.llm.stored import join_on_doc_id, materialize
from siftwell.llm.texts import select_id_and_text, text_or_empty
from siftwell.llm.toxicity.grammar import (
    COMMON_INSULTS,
    LETTERS,
    ClauseMatcher,
    MatchSummary,
    entries_for,
    deobfuscate,
)

_SPURIOUS_MATCH_RATE = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """An insult lexicon and logistic regression coefficients for the grammar's evidence and evidence density.

    An unfitted model uses only the built-in insults. Scores depend only on the text; null text is treated as empty.
    """

    insults: Mapping[str, float] = field(default_factory=COMMON_INSULTS.copy)
    log_odds: Sequence[float] = (-4.0, 2.5, 1.5)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        min_purity: float = 0.5,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> Self:
        """Fit on the texts of at most ``max_examples`` randomly sampled rows of ``labels``, skipping null labels.

        A word or stem is added to the lexicon if it is significantly associated with toxicity and reaches
        ``min_purity``, on a scale from 0 (the base rate) to 1 (only in toxic examples). Duplicates and most
        near-duplicates count as one example.
        """
        require_columns(labels, [id_column, label_column])
        typed_labels = labels.select(
            column(id_column).cast("bigint").alias("doc_id"),
            column(label_column).cast("boolean"),
        )
        shuffled = (
            typed_labels.toDF("doc_id", "toxic")
            .dropna()
            .orderBy(seeded_hash(["doc_id"], DEFAULT_SEED, "toxicity"), "toxic")
        )
        labelled = join_on_doc_id(
            select_id_and_text(docs, id_column, text_column),
            materialize(shuffled.limit(max_examples)),
        )
        duplicate_groups = labelled.groupBy(
            "toxic", F.pandas_udf(_minhash_keys, "bigint")("text").alias("family")
        )
        examples = materialize(duplicate_groups.agg(F.min("text").alias("text"))).table

        model = cls({**_learn_insult_lexicon(examples, min_purity), **COMMON_INSULTS})
        # Inject spurious matches, since unseen clean texts contain them more often than the lexicon's training texts.
        add_spurious_match = ~F.col("toxic") & is_in_sample(
            seeded_hash(["family"], DEFAULT_SEED, "stray"), _SPURIOUS_MATCH_RATE
        )
        with_evidence = examples.withColumn(
            "evidence",
            model._findings(F.col("text"))["evidence"] + add_spurious_match.cast("int"),
        )
        rows = with_evidence.select(
            "toxic", *_evidence_features(F.col("evidence"), F.col("text"))
        ).toPandas()
        rows = rows.sort_values(list(rows.columns)).to_numpy(float)
        return cls(
            model.insults,
            tuple(
                fit_logistic_regression(
                    rows[:, 1:], rows[:, 0], model.log_odds
                ).tolist()
            ),
        )

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, ``evidence``, ``n_insults`` and ``n_threats`` for each row."""
        with_matches = select_id_and_text(docs, id_column, text_column).withColumn(
            "found", self._findings(F.col("text"))
        )
        return with_matches.select(
            "doc_id",
            self._score(F.col("found.evidence"), F.col("text")).alias("score"),
            "found.*",
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.3, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score below the threshold."""
        text = text_or_empty(text_column)
        return docs.filter(
            self._score(self._findings(text)["evidence"], text) < threshold
        )

    def _findings(self, text: Column) -> Column:
        insults = self.insults

        def match_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            matcher = ClauseMatcher(insults)
            for texts in batches:
                yield pd.DataFrame(
                    map(matcher.match, texts), columns=MatchSummary._fields
                )

        return F.pandas_udf(
            match_batches, "evidence double, n_insults int, n_threats int"
        )(text)

    def _score(self, evidence: Column, text: Column) -> Column:
        intercept, *weights = self.log_odds
        terms = (
            weight * feature
            for weight, feature in zip(
                weights, _evidence_features(evidence, text), strict=True
            )
        )
        return 1 / (1 + F.exp(-sum(terms, intercept)))


def _evidence_features(evidence: Column, text: Column) -> list[Column]:
    """Return log-scaled total and length-normalized evidence, so an isolated match does not flag a long document."""
    return [
        F.log1p(evidence).alias("amount"),
        F.log1p(evidence * 1000 / (F.length(text) + 500)).alias("density"),
    ]


def _minhash_keys(texts: pd.Series) -> pd.Series:
    """Return the MinHash of each text's five-word shingles, which near-duplicates are likely to share."""

    def compute_minhash(text: str) -> int:
        words = text.encode().split()
        return min(
            zlib.crc32(b" ".join(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        )

    return texts.map(compute_minhash)


def _candidate_lexicon_entries(texts: pd.Series) -> pd.Series:
    """For each text, return the space-separated lexicon entries that would match each of its distinct words."""
    word_sets = (set(LETTERS.findall(deobfuscate(text))) for text in texts)
    return pd.Series(
        [" ".join(chain.from_iterable(map(entries_for, words))) for words in word_sets],
        dtype=object,
    )


def _learn_insult_lexicon(examples: DataFrame, min_purity: float) -> dict[str, float]:
    """Return weights for the entries significantly associated with toxicity, correcting for multiple comparisons."""
    occurrences = examples.withColumn(
        "entry",
        F.explode(
            F.split(F.pandas_udf(_candidate_lexicon_entries, "string")("text"), " ")
        ),
    )
    toxic_group = F.when(F.col("toxic"), F.col("family"))
    in_multiple_groups = (F.min(toxic_group) != F.max(toxic_group)).alias(
        "is_widespread"
    )
    counts = occurrences.groupBy("entry").agg(
        F.count("*").alias("n"), F.count_if("toxic").alias("hits"), in_multiple_groups
    )
    candidates = materialize(
        counts.filter("n > 1 AND entry != ''"), share=F.sum("hits") / F.sum("n")
    )
    n = F.col("n")
    hits = F.col("hits")
    base_rate = candidates.totals["share"]
    if base_rate in (None, 0, 1):
        return {}
    # Log-likelihood ratio of an entry's toxic rate against the base rate across all entries.
    llr = hits * F.log(hits / n / base_rate) + F.coalesce(
        (n - hits) * F.log((n - hits) / n / (1 - base_rate)), F.lit(0)
    )
    meets_min_purity = hits / n >= base_rate + min_purity * (1 - base_rate)
    significant = candidates.table.filter(
        F.col("is_widespread") & meets_min_purity & (llr >= math.log(candidates.n_rows))
    )
    entry_counts = {row.entry: (row.hits, row.n) for row in significant.collect()}
    # Drop stems that match nothing beyond a longer entry, since they would only add false positives.
    stems = (
        (entry, stem)
        for entry in entry_counts
        for stem in entries_for(entry.rstrip("*"))[1:]
    )
    redundant = {
        stem
        for entry, stem in stems
        if stem != entry and entry_counts.get(stem) == entry_counts[entry]
    }
    return {
        entry: (n_toxic / (n_total + 1)) ** 2
        for entry, (n_toxic, n_total) in entry_counts.items()
        if entry not in redundant
    }

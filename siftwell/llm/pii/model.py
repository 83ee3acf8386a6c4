"""Training, threshold selection and corpus inference for the PII span classifier."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.columns import column, require_columns
from siftwell.llm.calibration import fit_logistic_regression, sigmoid
from siftwell.llm.pii.boosting import BoostedTrees
from siftwell.llm.pii.candidates import (
    KINDS,
    Span,
    find_candidate_spans,
    find_rule_based_spans,
    features,
)
from siftwell.llm.pii.examples import generate_synthetic_examples
from siftwell.llm.texts import select_id_and_text

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, probability: double, certain: boolean>>"


@dataclass(frozen=True)
class PiiModel:
    """PII span classifier with boosted trees, a calibration intercept and slope, and a decision threshold per kind."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        max_candidates: int = 50_000,
        min_precision: float = 0.98,
    ) -> Self:
        """Train on a random sample of at most ``max_candidates`` candidate spans from annotated texts.

        ``annotated_df`` has ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``). A quarter of the texts
        is held out to calibrate the probabilities and to select, for each kind, the lowest threshold of at least 0.5
        that reaches ``min_precision``.
        """
        require_columns(annotated_df, ["text", "spans"])
        texts = annotated_df.select(
            "text", "spans", F.xxhash64("text").alias("drawn")
        ).dropna()
        candidates = texts.mapInPandas(
            _labelled_candidates,
            "drawn bigint, kind string, row array<int>, label boolean",
        )
        sample = (
            candidates.orderBy("drawn", "row", "label")
            .limit(max_candidates)
            .toArrow()
            .to_pandas()
        )
        held_out = (sample.drawn % 4 == 0).to_numpy()
        if held_out.all():
            raise ValueError(
                "The annotated texts hold too few candidates to learn from"
            )
        rows, labels = np.stack(sample.row).astype(np.uint8), sample.label.to_numpy(
            float
        )
        trees = BoostedTrees.fit(rows[~held_out], labels[~held_out])

        log_odds, labels, kinds = (
            trees.log_odds(rows[held_out]),
            labels[held_out],
            sample.kind[held_out],
        )
        intercept, slope = fit_logistic_regression(
            log_odds, labels, prior=(0.0, 1.0), penalty=1.0
        ).tolist()
        probs = sigmoid(intercept + slope * log_odds)
        thresholds = {
            kind: _select_threshold(
                probs[kinds == kind], labels[kinds == kind], min_precision
            )
            for kind in KINDS
        }
        return cls(trees, (intercept, slope), thresholds)

    @classmethod
    def without_annotations(cls, spark: SparkSession) -> Self:
        """Fit a model on synthetic examples of common PII formats."""
        return cls.fit(generate_synthetic_examples(spark))

    def find(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's ``doc_id`` and ``spans``, sorted by start and kind; a null or empty text has no spans.

        Rule-based spans are marked ``certain``. Classifier spans are added in descending order of probability,
        unless they overlap a previously accepted classifier span or are fully covered by rule-based spans.
        """

        def find_spans(texts: pd.Series) -> pd.Series:
            return pd.Series([self._spans(text) for text in texts], dtype=object)

        texts = select_id_and_text(docs, id_column, text_column)
        return texts.select(
            "doc_id", F.pandas_udf(find_spans, _SPANS_SCHEMA)("text").alias("spans")
        )

    def redact(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace each span, or group of overlapping spans, with its kind, e.g. ``<EMAIL>``. A null text stays null."""

        def redact_batch(texts: pd.Series) -> pd.Series:
            return pd.Series(
                [_redact_text(text, self._spans(text or "")) for text in texts],
                dtype=object,
            )

        text = column(text_column)
        return docs.withColumn(
            text_column, F.coalesce(F.pandas_udf(redact_batch, "string")(text), text)
        )

    def _spans(self, text: str) -> list[dict]:
        spans = [
            {**span._asdict(), "probability": 1.0, "certain": True}
            for span in find_rule_based_spans(text)
        ]
        if candidates := list(find_candidate_spans(text)):
            spans.extend(self._accepted(text, candidates, spans))
        return sorted(
            spans,
            key=lambda span: (span["start"], KINDS.index(span["kind"]), span["end"]),
        )

    def _accepted(
        self, text: str, candidates: list[Span], rule_based_spans: list[dict]
    ) -> list[dict]:
        intercept, slope = self.calibration
        feature_batches = (
            np.array([features(text, span) for span in batch], np.uint8)
            for batch in _batch_candidates(candidates)
        )
        probs = sigmoid(
            intercept
            + slope
            * np.concatenate([self.trees.log_odds(rows) for rows in feature_batches])
        )
        rule_mask, accepted_mask = np.zeros((2, len(text)), bool)
        for span in rule_based_spans:
            rule_mask[span["start"] : span["end"]] = True
        accepted = []
        for index in np.argsort(-probs, kind="stable"):
            kind, start, end = span = candidates[index]
            if (
                probs[index] >= self.thresholds[kind]
                and not rule_mask[start:end].all()
                and not accepted_mask[start:end].any()
            ):
                accepted_mask[start:end] = True
                accepted.append(
                    {**span._asdict(), "probability": probs[index], "certain": False}
                )
        return accepted


def _labelled_candidates(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, spans, text_hash in batch.itertuples(index=False):
            true_spans = {
                Span(span["kind"], span["start"], span["end"]) for span in spans
            }
            rows.extend(
                (text_hash, span.kind, features(text, span), span in true_spans)
                for span in find_candidate_spans(text)
            )
        yield pd.DataFrame(rows, columns=["drawn", "kind", "row", "label"])


def _batch_candidates(
    candidates: list[Span], batch_size: int = 4096
) -> Iterator[list[Span]]:
    return (
        candidates[start : start + batch_size]
        for start in range(0, len(candidates), batch_size)
    )


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.linspace(0.5, 1.0, 101):
        accepted_labels = labels[probs >= threshold]
        if accepted_labels.sum() >= min_precision * len(accepted_labels):
            break
    return float(threshold)


def _redact_text(text: str | None, spans: list[dict]) -> str | None:
    """Redact the spans. Return None if there are none, to avoid serializing unchanged text back to the JVM."""
    if not spans:
        return None
    segments, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            segments += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join(segments) + text[cursor:]

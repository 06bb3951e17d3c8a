"""PII detection using weak supervision, with no hand-labelled spans.

Labeling functions vote on every candidate span. Expectation-maximisation estimates each labeler's reliability from
their agreement across the corpus, as in Dawid and Skene (1979). The resulting probabilities are soft labels for a
logistic span classifier, which also uses the span's kind and shape. All evidence is discrete, so the corpus aggregates
to one count per combination, bounded by `EVIDENCE_SHAPE`, and both models are fitted on all candidates.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode_outer
from pyspark.sql.pandas.types import from_arrow_type

from candlemill.llm.arrays import iter_texts
from candlemill.llm.documents import repartition_if_small
from candlemill.llm.pii_labelers import (
    ADDED_KINDS,
    KINDS,
    LABELERS,
    Candidate,
    candidates,
)

# A span's shape combines one of four length buckets with has-digit and has-letter flags.
NUM_SHAPES = 16
EVIDENCE_SHAPE = (len(KINDS), NUM_SHAPES, *[3] * len(LABELERS))

# Prior on each labeler's reliability, and its weight as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20
# Labelers are designed to be better than random, but none is perfect.
RELIABILITY_RANGE = (0.6, 0.99)
# Soft label for a candidate on which every labeler abstains.
NO_VOTE_PROBABILITY = 0.05
MAX_ITERATIONS = 200

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": "string",
            "start": "int64",
            "end": "int64",
            "is_base": "bool",
            "score": "double",
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    is_base: bool
    score: float


@dataclass(frozen=True)
class SpanModel:
    # Estimated accuracy of each labeler when it does not abstain.
    reliabilities: dict[str, float]
    # Predicted probability that a span is PII, indexed by evidence code.
    scores: np.ndarray

    def spans(self, text: str, threshold: float) -> list[Span]:
        """Return base spans plus non-overlapping spans selected greedily by score, sorted by start and kind."""
        scored = [
            Span(
                *candidate[:3],
                candidate.is_base,
                float(self.scores[_encode_evidence(candidate)]),
            )
            for candidate in candidates(text)
        ]
        selected = []
        covered = bytearray(len(text) if scored else 0)
        for span in sorted(
            scored, key=lambda span: (not span.is_base, -span.score, span.start)
        ):
            is_eligible = span.kind in ADDED_KINDS and span.score >= threshold
            if (
                span.is_base
                or is_eligible
                and covered.find(1, span.start, span.end) < 0
            ):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                selected.append(span)
        return sorted(selected, key=lambda span: (span.start, KINDS.index(span.kind)))


def fit_span_model(docs_df: DataFrame) -> SpanModel:
    """Fit the model on all candidate spans in `text`. If there are none, the labelers are weighted equally."""

    def extract_evidence(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(map(_encode_evidence, candidates(text)))
                for text in iter_texts(texts)
            ],
            pa.list_(pa.int64()),
        )

    evidence_df = repartition_if_small(docs_df.select("text")).select(
        arrow_udf(extract_evidence, "array<long>")("text").alias("evidence")
    )
    code_counts = (
        evidence_df.select(explode_outer("evidence").alias("code"))
        .groupBy("code")
        .count()
        .toArrow()
        .drop_null()
    )
    codes = code_counts["code"].to_numpy()
    counts = code_counts["count"].to_numpy()

    votes = _decode_evidence(codes)[2]
    reliabilities = estimate_reliabilities(votes, counts)
    labels = np.where(
        votes.any(axis=1), _sigmoid(votes @ _logit(reliabilities)), NO_VOTE_PROBABILITY
    )
    weights = _fit_classifier(
        _build_features(codes),
        labels,
        counts,
        np.append(_logit(reliabilities), _logit(NO_VOTE_PROBABILITY)),
    )
    codes_by_kind = np.arange(np.prod(EVIDENCE_SHAPE)).reshape(len(KINDS), -1)
    scores = np.concatenate(
        [
            _sigmoid(_build_features(kind_codes) @ weights)
            for kind_codes in codes_by_kind
        ]
    )
    return SpanModel(dict(zip(LABELERS, reliabilities.tolist())), scores)


def find_personal_data(
    docs_df: DataFrame, model: SpanModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id` and the PII `spans` (`kind`, `start`, `end`, `is_base`, `score`) for each input row.

    Offsets are in code points, and ends are exclusive. Well-formed e-mail and IPv4 addresses, card numbers and
    international phone numbers are *base* spans: they are always returned and may overlap across kinds. The
    classifier adds spans of other kinds that score at least `threshold`, resolving overlaps by highest score and
    then by earliest start.

    Null and empty texts have no spans, and texts are never truncated. Rows are processed independently, so ids
    may be null or duplicated. Other columns are ignored, and empty input produces empty output.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.spans(text, threshold) for text in iter_texts(texts)], SPANS_TYPE
        )

    spans = arrow_udf(detect_spans, from_arrow_type(SPANS_TYPE))("text")
    return repartition_if_small(docs_df.select("doc_id", "text")).select(
        "doc_id", spans.alias("spans")
    )


def redact_personal_data(
    docs_df: DataFrame, model: SpanModel, threshold: float = 0.5
) -> DataFrame:
    """Replace each span that `find_personal_data` detects with a tag such as `<EMAIL>`. Null texts stay null."""

    def redact(texts: pa.Array) -> pa.Array:
        redacted = [
            _redact_spans(text, model.spans(text, threshold))
            for text in iter_texts(texts)
        ]
        return pa.array(redacted, pa.string(), mask=texts.is_null())

    return docs_df.withColumn("text", arrow_udf(redact, "string")("text"))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler reliabilities by expectation-maximisation over `votes` (1, 0 or -1), weighted by `counts`.

    A single vote says nothing about agreement between labelers, so only rows with multiple votes are used.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(MAX_ITERATIONS):
        posteriors = _sigmoid(votes @ _logit(reliabilities))
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        estimates = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimates.clip(*RELIABILITY_RANGE)
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-9):
            break
    return reliabilities


def _fit_classifier(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    vote_weights: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression on soft labels, with L2 regularisation towards `vote_weights`.

    Updates use the 1/4 upper bound on the loss's curvature, so they cannot overshoot.
    """
    prior_weights = np.pad(vote_weights, (0, features.shape[1] - len(vote_weights)))
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock in a process that has forked to start the JVM.
    inverse_hessian = np.linalg.pinv(
        features.T * counts @ features / 4 + np.eye(len(prior_weights)), hermitian=True
    )
    weights = prior_weights
    for _ in range(MAX_ITERATIONS):
        weights = weights - inverse_hessian @ (
            features.T @ (counts * (_sigmoid(features @ weights) - labels))
            + weights
            - prior_weights
        )
    return weights


def _encode_evidence(span: Candidate) -> int:
    """Encode the span's kind, shape and votes as a flat index into `EVIDENCE_SHAPE`."""
    length_bucket = min((len(span.value) // 8).bit_length(), 3)
    shape = (
        4 * length_bucket
        + 2 * any(map(str.isdigit, span.value))
        + any(map(str.isalpha, span.value))
    )
    code = KINDS.index(span.kind) * NUM_SHAPES + shape
    for labeler in LABELERS.values():
        code = 3 * code + labeler(span) + 1
    return code


def _decode_evidence(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kinds, shapes, *votes = np.unravel_index(codes, EVIDENCE_SHAPE)
    return kinds, shapes, np.column_stack(votes) - 1


def _build_features(codes: np.ndarray) -> np.ndarray:
    """Build the feature matrix: votes, an all-abstained flag, and one-hot encodings of kind and (kind, shape)."""
    kinds, shapes, votes = _decode_evidence(codes)
    kind_shape_one_hot = np.eye(len(KINDS) * NUM_SHAPES)[kinds * NUM_SHAPES + shapes]
    return np.column_stack(
        [votes, ~votes.any(axis=1), np.eye(len(KINDS))[kinds], kind_shape_one_hot]
    )


def _redact_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _logit(probability):
    return np.log(probability / (1 - probability))


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2

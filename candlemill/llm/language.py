"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Spherical k-means splits each
language into a few clusters, so that its lists, headlines and prose each have a nearby centroid. A text is rejected
when its similarity to the nearest centroid is much lower than that of labelled texts of the same language and length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, map_from_arrays, try_element_at
from pyspark.sql.pandas.types import from_arrow_type

from candlemill.functions.formulas import to_named_columns
from candlemill.llm.arrays import iter_texts
from candlemill.llm.documents import repartition_if_small

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 14
NUM_FEATURES = 1 << FEATURE_BITS
# Number of characters processed at a time when counting n-grams.
SLICE_SIZE = 1 << 20
# A text's length band is the bit length of its letter count.
LENGTH_BANDS = 33
# Each centroid takes 64 KB, so this limits the size of the model collected to the driver and sent to tasks.
MAX_LANGUAGES = 500
MIN_CLUSTER_TEXTS = 25
KMEANS_ITERATIONS = 20

PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "band": pa.int64(),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    # One unit vector per row, and each row's index into `languages`.
    centroids: np.ndarray
    centroid_languages: np.ndarray
    # Minimum accepted cosine similarity, indexed by language and length band.
    floors: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    max_clusters: int = 4,
    sample_per_language: int = 1000,
    tolerance: float = 0.5,
) -> LanguageModel:
    """Fit a model on the rows with a non-null `lang` and at least one letter in `text`.

    Document frequencies and rejection thresholds are computed from all of these rows. Only the centroids (up to
    `max_clusters` per language) are fitted on a hash-based sample of at most `sample_per_language` distinct texts.
    A text is accepted if its cosine similarity is at least `tolerance` times the mean for its language and length.

    Duplicate rows count once per occurrence, and other columns are ignored. If there are no usable rows, the model
    has no languages.
    """
    labelled = repartition_if_small(
        labelled.where("lang IS NOT NULL").selectExpr("CAST(lang AS string)", "text")
    )
    idf = _compute_idf(labelled)
    centroid_table = _fit_centroids(labelled, idf, max_clusters, sample_per_language)
    languages, language_ids = np.unique(
        np.array(centroid_table["lang"].to_pylist(), object), return_inverse=True
    )
    centroids = np.frombuffer(
        b"".join(centroid_table["centroid"].to_pylist()), "<f4"
    ).reshape(-1, NUM_FEATURES)
    model = LanguageModel(
        list(languages),
        idf,
        centroids,
        language_ids,
        np.zeros((len(languages), LENGTH_BANDS)),
    )
    return replace(model, floors=tolerance * _compute_mean_cosines(labelled, model))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred`, `score` (cosine similarity) and `rejected`.

    Rejected texts still report their nearest language, and ties are broken alphabetically. Null texts and texts
    without letters are labelled `und`, scored 0 and rejected. A model with no languages labels all other texts `und`
    too, but does not reject them. Texts are never truncated. Predictions depend only on `text`, so ids may be null or
    duplicated and other columns are ignored. Empty input gives an empty result.
    """
    predictions = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", _predict(model).alias("found")
    )
    return predictions.select(
        "doc_id", "found.lang_pred", "found.score", "found.rejected"
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, leaving all columns unchanged."""
    return docs.where(~_predict(model)["rejected"])


class _NgramCounter:
    """Counts character n-grams after lower-casing and collapsing each run of non-letters to a single space."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._symbols = np.where(
            np.strings.isalpha(code_points.view("U1")), code_points, np.uint32(ord(" "))
        )

    def count(self, text: str) -> tuple[np.ndarray, int]:
        """Return the hashed n-gram counts and the number of letters."""
        counts = np.zeros(NUM_FEATURES, np.float32)
        n_letters = 0
        for start in range(0, len(text), SLICE_SIZE):
            padded = f" {text[start : start + SLICE_SIZE].lower()} "
            symbols = self._symbols.take(
                np.frombuffer(padded.encode("utf-32-le"), "<u4")
            )
            is_letter = symbols != ord(" ")
            n_letters += np.count_nonzero(is_letter)
            keep_mask = np.ones_like(is_letter)
            np.logical_or(is_letter[1:], is_letter[:-1], out=keep_mask[1:])
            symbols = symbols[keep_mask]
            hashes = [symbols * np.uint32(0x9E3779B1)]
            for prefix_length in range(1, MAX_NGRAM_LENGTH):
                hashes.append(
                    (hashes[-1][:-1] + symbols[prefix_length:]) * np.uint32(0x85EBCA6B)
                )
            features = np.concatenate(hashes) >> (32 - FEATURE_BITS)
            counts += np.bincount(features, minlength=NUM_FEATURES).astype(np.float32)
        return counts, int(n_letters)

    def unit_vector(self, text: str, idf: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the L2-normalised TF-IDF vector and the number of letters.

        Term frequencies are square-root scaled so that a single repeated word cannot dominate.
        """
        counts, n_letters = self.count(text)
        weights = np.sqrt(counts) * idf
        return weights / (np.linalg.norm(weights) or 1), n_letters


def _predict(model: LanguageModel) -> Column:
    def classify_text(
        counter: _NgramCounter, text: str
    ) -> tuple[str, float, bool, int]:
        vector, n_letters = counter.unit_vector(text, model.idf)
        band = n_letters.bit_length()
        if not n_letters or not model.languages:
            return UNDETERMINED, 0.0, not n_letters, band
        cosines = model.centroids @ vector
        language_id = model.centroid_languages[cosines.argmax()]
        cosine = min(float(cosines.max()), 1.0)
        return (
            model.languages[language_id],
            cosine,
            bool(cosine < model.floors[language_id, band]),
            band,
        )

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _NgramCounter()
        for texts in batches:
            yield pa.array(
                [classify_text(counter, text) for text in iter_texts(texts)],
                PREDICTION_TYPE,
            )

    return arrow_udf(predict, from_arrow_type(PREDICTION_TYPE))("text")


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights from document frequencies that are pre-aggregated per partition.

    An extra slot after the last feature holds the document count.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = _NgramCounter()
        doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            for counts, n_letters in map(counter.count, iter_texts(batch["text"])):
                if n_letters:
                    doc_freqs[:-1] += counts > 0
                    doc_freqs[-1] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "n_texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_frequencies, "feature long, n_texts long"
    )
    total_counts = (
        partial_counts.groupBy("feature")
        .agg(*to_named_columns(n_texts="sum(n_texts)"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[total_counts["feature"].to_numpy()] = total_counts["n_texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_centroids(
    labelled: DataFrame, idf: np.ndarray, max_clusters: int, sample_size: int
) -> pa.Table:
    """Return one (`lang`, `centroid`) row per cluster. Each language's sample is held in memory by a single task."""

    def vectorise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _NgramCounter()
        for texts in batches:
            vectors = (counter.unit_vector(text, idf)[0] for text in iter_texts(texts))
            yield pa.array(
                [vector.astype("<f2").tobytes() for vector in vectors], pa.binary()
            )

    def cluster_sample(sample: pa.Table) -> pa.Table:
        vectors = np.frombuffer(
            b"".join(sample.sort_by("draw")["vector"].to_pylist()), "<f2"
        )
        centroids = spherical_k_means(
            vectors.reshape(-1, NUM_FEATURES).astype(np.float32), max_clusters
        )
        serialised = [centroid.astype("<f4").tobytes() for centroid in centroids]
        return pa.table(
            {"lang": sample["lang"][: len(serialised)], "centroid": serialised}
        )

    sample = _sample_per_language(labelled.where(r"text RLIKE r'\p{L}'"), sample_size)
    vectors = sample.select(
        "lang", "draw", arrow_udf(vectorise, "binary")("text").alias("vector")
    )
    centroids_df = vectors.groupBy("lang").applyInArrow(
        cluster_sample, "lang string, centroid binary"
    )
    return centroids_df.toArrow().sort_by(
        [("lang", "ascending"), ("centroid", "ascending")]
    )


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct texts per language, taking those with the smallest hash (`draw`).

    Rows are pre-filtered by a hash cutoff to avoid shuffling the full input.
    """
    hashed = labelled.selectExpr(
        "lang", "text", "shiftrightunsigned(xxhash64(text), 1) AS draw"
    )
    counts = (
        hashed.groupBy("lang")
        .agg(*to_named_columns(n_texts="approx_count_distinct(draw)"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    # Oversample by 50% so that enough texts pass the filter even though the counts are approximate.
    hash_cutoffs = map_from_arrays(
        lit([row.lang for row in counts]).cast("array<string>"),
        lit(
            [1.5 * sample_size / max(row.n_texts, 1) * 2.0**63 for row in counts]
        ).cast("array<double>"),
    )
    candidates = hashed.where(
        col("draw") <= try_element_at(hash_cutoffs, "lang")
    ).distinct()
    return candidates.selectExpr(
        "*", "row_number() OVER (PARTITION BY lang ORDER BY draw) AS turn"
    ).where(f"turn <= {sample_size}")


def spherical_k_means(vectors: np.ndarray, max_clusters: int) -> np.ndarray:
    """Fit up to `max_clusters` unit centroids to unit `vectors`, using the first vectors as initial centroids."""
    centroids = vectors[: max(1, min(max_clusters, len(vectors) // MIN_CLUSTER_TEXTS))]
    previous_assignments = None
    for _ in range(KMEANS_ITERATIONS):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        if np.array_equal(assignments, previous_assignments):
            break
        previous_assignments = assignments
        sums = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _compute_mean_cosines(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the mean cosine similarity of correctly classified texts by language and length band.

    Empty bands are filled from the nearest non-empty band. The similarity of short texts grows roughly with the
    square root of their length, so the value is scaled down when it fills a shorter band.
    """
    predictions = labelled.select("lang", _predict(model).alias("found"))
    score_if_correct = "if(lang = found.lang_pred, found.score, NULL)"
    means = (
        predictions.groupBy("lang", "found.band")
        .agg(*to_named_columns(cosine=f"avg({score_if_correct})"))
        .dropna()
        .collect()
    )
    mean_cosines = np.zeros(model.floors.shape)
    bands = np.arange(LENGTH_BANDS)
    for language_id, language in enumerate(model.languages):
        if observed := sorted(
            (row.band, row.cosine) for row in means if row.lang == language
        ):
            observed_bands, cosines = np.array(observed).T
            nearest = abs(bands[:, None] - observed_bands).argmin(axis=1)
            mean_cosines[language_id] = cosines[nearest] * np.minimum(
                1, 2 ** ((bands - observed_bands[nearest]) / 2)
            )
    return mean_cosines

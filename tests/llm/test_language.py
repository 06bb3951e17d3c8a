import random
from collections import Counter

import numpy as np
import pytest

from candlemill.llm.language import (
    drop_rejected,
    fit_language_model,
    identify_languages,
    spherical_k_means,
)
from tests.llm.support import collect_row_counts, make_df

# Synthetic languages. The last uses two scripts, so a single centroid cannot represent it.
SYLLABLES = {
    "aa": ["ka ki ku ma mi na no ta to ra"],
    "bb": ["sch ber ung eit ver ach lich tz en ge"],
    "cc": ["qué ción los dad ño es ar ía por la", "ко ни ст ра во ли да же пр то"],
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_text(syllables, n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_labelled_samples(start_id, n_per_language):
    return [
        (n, generate_text(scripts[n % len(scripts)], 6 + n * 7 % 150, n), lang)
        for lang, scripts in SYLLABLES.items()
        for n in range(start_id, start_id + n_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "aa"),
        (1, "123", "digits only"),
        (2, "unlabelled", None),
        *make_labelled_samples(0, 2),
    ]
    return fit_language_model(
        make_df(spark, make_labelled_samples(0, 200) + edge_cases, LABELLED_SCHEMA),
        sample_per_language=120,
    )


def test_held_out_texts_are_classified_correctly_and_accepted(spark, model):
    held_out = [
        (doc_id, text, lang)
        for doc_id, (_, text, lang) in enumerate(make_labelled_samples(1000, 60))
    ]
    predictions = identify_languages(
        make_df(
            spark,
            [(doc_id, text, "aa") for doc_id, text, _ in held_out],
            LABELLED_SCHEMA,
        ),
        model,
    )
    assert collect_row_counts(
        predictions, "doc_id", "lang_pred", "rejected", "score BETWEEN 0 AND 1"
    ) == Counter((doc_id, lang, False, True) for doc_id, _, lang in held_out)
    assert (
        model.languages == ["aa", "bb", "cc"]
        and (np.bincount(model.centroid_languages) > 1).all()
    )


def test_drops_texts_far_from_all_centroids(spark, model):
    rows = [
        (1, generate_text("λο γος φι σο πα τε ρα", 80, 1)),
        (2, "zzzz " * 80),
        (3, "12"),
        (4, None),
        (5, "kami tora"),
    ]
    accepted = drop_rejected(make_df(spark, rows), model)
    assert accepted.columns == make_df(spark, rows).columns
    assert collect_row_counts(accepted, "doc_id") == Counter([(5,)])


def test_edge_cases(spark, model):
    mostly_bb_text = (
        generate_text(SYLLABLES["aa"][0], 2000, 1)
        + " "
        + generate_text(SYLLABLES["bb"][0], 200, 2) * 1000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "42 ½ _ 😀"),
        (None, "KAKIMA TORA"),
        *[(4, "tomina")] * 2,
        (5, mostly_bb_text),
    ]
    assert collect_row_counts(
        identify_languages(make_df(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score = 0",
    ) == Counter(
        [
            *((n, "und", True) for n in (1, 2, 3)),
            (None, "aa", False),
            *[(4, "aa", False)] * 2,
            (5, "bb", False),
        ]
    )
    assert identify_languages(make_df(spark, []), model).collect() == []


def test_breaks_language_ties_alphabetically(spark):
    docs = make_df(
        spark, [(1, "same text", "zz"), (2, "same text", "mm")], LABELLED_SCHEMA
    )
    assert collect_row_counts(
        identify_languages(docs, fit_language_model(docs)), "lang_pred"
    ) == Counter({("mm",): 2})


def test_empty_model_predicts_undetermined_and_rejects_only_empty_text(spark):
    predictions = identify_languages(
        make_df(spark, [(1, "words"), (2, "")]),
        fit_language_model(make_df(spark, [], LABELLED_SCHEMA)),
    )
    assert collect_row_counts(predictions) == Counter(
        [(1, "und", 0.0, False), (2, "und", 0.0, True)]
    )


def test_spherical_k_means_separates_orthogonal_vectors():
    vectors = np.tile(np.eye(2, dtype=np.float32), (50, 1))
    assert spherical_k_means(vectors, 4).tolist() == [[1, 0], [0, 1]]

"""Test the forward algorithm against brute-force segmentation, and accuracy on held-out texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sendledger.llm import queries
from sendledger.llm.arrays import flatten_to_bytes
from sendledger.llm.language_id import identify_languages, filter_by_language_score
from sendledger.llm.lattice import Lattice, Vocabulary
from sendledger.llm.recipe import is_held_out, train_default_language_model
from tests.llm.corpora import SYLLABLES, make_documents, prose
from tests.support import collect_sorted_rows

VOCABULARY = Vocabulary([b" a", b"ab", b"ba", b"aba", b"aa", b" abab", b"a b"])
WORDS = [b" ababa", b"", b" b", b" aaxaab", b" "]


def segmentations(word):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in VOCABULARY.pieces:
            piece_id = VOCABULARY.pieces.index(word[:size])
            yield from ([piece_id, *rest] for rest in segmentations(word[size:]))


def test_lattice_sums_over_all_segmentations():
    probs = np.random.default_rng(7).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T
    lattice = Lattice(VOCABULARY, *flatten_to_bytes(pa.array(WORDS)))
    likelihoods = [
        sum(probs[path].prod(axis=0) for path in segmentations(word)) for word in WORDS
    ]
    expected = np.zeros(len(probs))
    for count, (word, likelihood) in enumerate(zip(WORDS, likelihoods), 1):
        for path in segmentations(word):
            np.add.at(expected, path, count * math.prod(probs[path, 0]) / likelihood[0])

    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(
        np.log(probs[:, 0]), np.arange(1, 6)
    ) == pytest.approx(expected)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a table in which every held-out row is mislabelled."""
    languages = [*SYLLABLES] * 20
    rows = [(n, prose(n, 60, lang), lang) for n, lang in enumerate(languages)]
    docs = make_documents(spark, [*rows, (None, prose(0, 9), None), (99, None, "en")])
    mislabelled_df = docs.filter(is_held_out()).replace(list(SYLLABLES), "xx", "lang")
    return train_default_language_model(
        docs.filter(~is_held_out()).union(mislabelled_df)
    )


def test_identifies_language_of_unseen_texts_regardless_of_label(spark, model):
    languages = [*SYLLABLES] * 30
    texts = [prose(-n, 8 if n else 40_000, lang) for n, lang in enumerate(languages)]
    texts[1], texts[2] = (
        texts[1].upper(),
        texts[2].replace(" ", "") * 300 + " | 42" * 500,
    )
    docs = make_documents(spark, [(n, text, "de") for n, text in enumerate(texts)])

    predictions_df = identify_languages(docs, model)

    assert model.languages == ["de", "en", "es"]
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == list(
        enumerate(languages)
    )
    assert all(
        0.9 < score <= 1 for (score,) in collect_sorted_rows(predictions_df, "score")
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    valid_row = (None, prose(1, 20))
    docs = make_documents(
        spark, [valid_row, valid_row, *enumerate([None, "", " \n", "12 + 3 😀"])]
    )
    prediction_counts = Counter(
        collect_sorted_rows(identify_languages(docs, model), "lang_pred", "score")
    )
    assert prediction_counts == {("und", 0.0): 4, ("en", 1.0): 2}
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert (
        collect_sorted_rows(filtered_df, "doc_id", "text", "score")
        == [(*valid_row, "extra")] * 2
    )


def test_model_trained_without_labels_predicts_undetermined(spark, model):
    docs = make_documents(spark, [(1, "some text"), (2, "42")])
    empty_model = train_default_language_model(docs)
    assert collect_sorted_rows(identify_languages(docs, empty_model)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert collect_sorted_rows(
        filter_by_language_score(docs, empty_model), "doc_id"
    ) == [(1,)]
    assert identify_languages(make_documents(spark, []), model).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        queries.languages(spark, sample_dir).filter("held_out").join(docs, "doc_id")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 250 < count < 420
    assert accuracy > 0.98

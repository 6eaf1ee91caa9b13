"""Tests for language identification on synthetic languages and held-out sample documents."""

import random
import zlib
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest

from tagflow.llm import language
from tagflow.llm.crf import Features, Words, forward_backward
from tagflow.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tagflow.llm.queries import document_languages, fit_on_training_split
from tests.llm.corpus import SYLLABLES, documents, random_text, with_conflicting_columns
from tests.rows import collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (n, random_text(rng, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    return documents(
        spark, [*rows, (90, None, "mute"), (91, "123", "mute"), (92, "abc", None)]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(
        with_conflicting_columns(labelled, "label draw run word rank"), steps=40
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1, 4])
    emissions = rng.random((11, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for word_indices in np.split(np.arange(11), np.cumsum(lengths)[:-1]):
        paths = (
            list(product(range(3), repeat=len(word_indices)))
            if len(word_indices)
            else []
        )
        weights = [
            emissions[word_indices, p].prod()
            * np.prod([transitions[t] for t in pairwise(p)])
            for p in paths
        ]
        for path, weight in zip(paths, weights):
            marginals[word_indices, path] += weight / sum(weights)
            for transition in pairwise(path):
                transition_counts[transition] += weight / sum(weights)
    actual = forward_backward(emissions, lengths, transitions, count_moves=True)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


def test_words_consist_of_letters_and_combining_marks():
    words = Words.of(["Ab1c", "", "\u0301 7", "😀 हिन्दी"])
    assert words.counts.tolist() == [2, 0, 0, 1]
    assert list(zip(words.starts, words.ends)) == [(0, 2), (3, 4), (2, 8)]


def test_detects_code_switch_boundaries(spark, model):
    rng = random.Random(1)
    segments = {
        lang: random_text(rng, n, lang)
        for lang, n in [("north", 30), ("south", 6), ("east", 14)]
    }
    text = ". ".join(segments.values())
    [row] = collect_dicts(identify_languages(documents(spark, [(1, text)]), model))
    assert {
        s["lang"]: text[s["start"] : s["end"]] for s in row["lang_spans"]
    } == segments
    assert (row["lang_pred"], row["score"]) == ("north", pytest.approx(0.6, abs=0.01))


def test_infers_unknown_word_language_from_context(model):
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()
    labels = model.marginals(Words.of(["thing qqq whble", "ciónña qqq osado"])).argmax(
        axis=1
    )
    assert [model.languages[label] for label in labels] == ["north"] * 3 + ["south"] * 3


def test_predictions_match_brute_force(spark, model):
    texts = ["thing osado", "ado ble ка st", "q ñawh x", "er er os os ли"]
    predictions = identify_languages(documents(spark, enumerate(texts)), model)
    for doc_id, predicted, score in collect_sorted_tuples(
        predictions, "doc_id", "lang_pred", "score"
    ):
        scores = model.scores(
            Features(Words.of([texts[doc_id]]).spellings, model.lexicon)
        )
        weighted_counts = np.zeros(3)
        for path in product(range(3), repeat=len(scores)):
            transition_score = sum(
                model.transitions[transition] for transition in pairwise(path)
            )
            weight = np.exp(
                float(scores[range(len(path)), path].sum() + transition_score)
            )
            weighted_counts += weight * np.bincount(path, minlength=3)
        assert predicted == model.languages[weighted_counts.argmax()]
        assert score == pytest.approx(
            weighted_counts.max() / weighted_counts.sum(), abs=1e-4
        )


def test_breaks_ties_by_language_name(spark, model):
    weight_fields = ("feature_weights", "lexicon_weights", "transitions")
    zero_weight_model = replace(
        model, **{name: 0 * getattr(model, name) for name in weight_fields}
    )
    predictions = identify_languages(
        documents(spark, [(1, "thing whble")]), zero_weight_model
    )
    assert collect_sorted_tuples(predictions, "lang_pred", "score") == [
        ("east", 0.33333)
    ]


def test_training_covers_every_segment_of_long_texts(spark):
    # Each text has five long segments, each using letters unique to that segment and language.
    rng = random.Random(3)
    alphabets = {"first": "abcdefghij", "second": "klmnopqrst"}

    def make_segment(lang, index, num_words):
        letter_pair = alphabets[lang][2 * index : 2 * index + 2]
        return " ".join(
            "".join(rng.choices(letter_pair, k=5)) for _ in range(num_words)
        )

    langs = [*alphabets] * 4
    rows = [
        (doc_id, " ".join(make_segment(lang, i, 4_000) for i in range(5)), lang)
        for doc_id, lang in enumerate(langs)
    ]
    trained_model = train_language_model(documents(spark, rows), steps=20)
    eval_docs = documents(
        spark,
        [(i, make_segment(lang, i, 5), lang) for lang in alphabets for i in range(5)],
    )
    assert (
        identify_languages(eval_docs, trained_model)
        .filter("lang_pred <> lang OR score < 0.9")
        .isEmpty()
    )
    assert len(trained_model.lexicon) == 2 * 5 * 2**5


def test_handles_edge_case_rows_and_long_text(spark, model):
    rng = random.Random(2)
    long_text = (
        f"{random_text(rng, 20_000, 'north')} {random_text(rng, 60_000, 'east')}"
    )
    evenly_mixed_text = " ".join(random_text(rng, 20, lang) for lang in SYLLABLES)
    rows = [(1, None), (2, ""), (3, "12 + 3"), (4, long_text), *[(None, "ciónña")] * 2]
    docs = with_conflicting_columns(documents(spark, rows), "score row")
    assert collect_sorted_tuples(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    ) == [
        *((doc_id, "und", 0) for doc_id in (1, 2, 3)),
        (4, "east", pytest.approx(0.75, abs=0.001)),
        *[(None, "south", pytest.approx(1, abs=0.01))] * 2,
    ]
    filtered_docs = filter_by_language_score(docs, model)
    assert filtered_docs.columns == docs.columns
    assert collect_sorted_tuples(filtered_docs, "doc_id", "score") == [
        (4, "extra"),
        (None, "extra"),
        (None, "extra"),
    ]
    assert filter_by_language_score(
        documents(spark, [(5, evenly_mixed_text)]), model
    ).isEmpty()


def test_empty_model_predicts_undetermined_and_keeps_docs_with_words(spark):
    empty_model = train_language_model(documents(spark, []))
    docs = documents(spark, [(1, "a"), (2, "")])
    assert (
        collect_sorted_tuples(
            identify_languages(docs, empty_model), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert collect_sorted_tuples(
        filter_by_language_score(docs, empty_model), "doc_id"
    ) == [(1,)]
    assert identify_languages(docs.limit(0), empty_model).isEmpty()


def test_training_is_deterministic_and_enforces_language_limit(
    labelled, model, monkeypatch
):
    retrained_model = train_language_model(labelled.repartition(5), steps=40)
    assert model.languages == sorted(SYLLABLES)
    assert (retrained_model.feature_weights == model.feature_weights).all()
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(labelled)


def test_training_excludes_held_out_documents(spark):
    rows = [
        (n, "word", "held" if zlib.crc32(b"%d" % n) % 4 == 2 else "seen")
        for n in range(20)
    ]
    assert fit_on_training_split(documents(spark, rows)).languages == ["seen"]


def test_held_out_accuracy_on_sample(spark, sample_dir, sample_docs):
    true_labels = dict(collect_sorted_tuples(sample_docs, "doc_id", "lang"))
    rows = collect_dicts(document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert (
        len(rows) == len(true_labels)
        and len(is_correct) > 200
        and np.mean(is_correct) >= 0.97
    )

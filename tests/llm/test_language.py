import random
import zlib
from itertools import product

import numpy as np
import pytest

from feedstats.llm.crf import ChainCrf, Features
from feedstats.llm.jobs import document_languages
from feedstats.llm.language import (
    UNDETERMINED,
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    collect_results,
    read_sample_rows,
)

# Synthetic languages. All contain the word "na", so its language can only be inferred from context.
SYLLABLES = {"xa": "ka ro mi tu ben", "xb": "sch ei ün der lo", "xc": "да по ни ве ст"}


def generate_language_text(lang: str, seed: int, length: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(length)
    )
    return " ".join("na" if i % 7 == 3 else word for i, word in enumerate(words))


def make_training_rows() -> list[tuple]:
    rows = [
        (n, generate_language_text(lang, n, 80), lang)
        for n, lang in enumerate(["xa"] * 80 + ["xb"] * 20 + ["xc"] * 5)
    ]
    return [
        *rows,
        rows[0],
        (None, None, "xa"),
        (1, "123", "digits"),
        (2, "unlabelled words", None),
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_language_model(
        make_documents_df(spark, make_training_rows(), "lang"), sample_documents=90
    )


def test_forward_backward_matches_sum_over_all_label_sequences():
    rng, crf = np.random.default_rng(1), ChainCrf(3)
    crf.weights[:, :4], crf.transitions[:] = rng.normal(size=(3, 4)), rng.normal(
        size=(3, 3)
    )
    bounds = np.array([0, 2, 2, 7, 8])
    features = Features(rng.integers(4, size=8), 4, np.arange(4), np.arange(4))
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    scores = crf.scores(features)[features.codes]
    for positions in (
        np.arange(start, end) for start, end in zip(bounds, bounds[1:]) if start < end
    ):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = np.exp(
            scores[positions, paths].sum(1)
            + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        crf.forward_backward(features, bounds), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_model_learns_to_prefer_self_transitions(model):
    assert model.languages == ["xa", "xb", "xc"]
    assert model.crf.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_training_is_independent_of_row_order(spark, model):
    retrained_model = train_language_model(
        make_documents_df(spark, make_training_rows()[::-1], "lang"),
        sample_documents=90,
    )
    assert np.array_equal(retrained_model.crf.weights, model.crf.weights)


def test_splits_mixed_language_text_into_spans(spark, model):
    text = f"{generate_language_text('xb', -1, 14)}. {generate_language_text('xc', -2, 42).upper()}, 42 {generate_language_text('xa', -3, 14)}"
    (row,) = collect_results(
        identify_languages(make_documents_df(spark, [(1, text)]), model)
    )
    assert [tuple(span.values()) for span in row["spans"]] == [
        ("xb", 0, 14),
        ("xc", 14, 42),
        ("xa", 56, 14),
    ]
    assert (row["lang_pred"], row["score"]) == ("xc", pytest.approx(0.6, abs=0.03))


def test_repeated_phrase_does_not_dominate_prediction(spark, model):
    text = (
        generate_language_text("xb", -1, 30)
        + f" {generate_language_text('xa', -2, 2)}" * 500
    )
    (row,) = collect_results(
        identify_languages(make_documents_df(spark, [(1, text)]), model)
    )
    assert (row["lang_pred"], [span["lang"] for span in row["spans"]]) == (
        "xb",
        ["xb", "xa"],
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    docs = [
        *make_edge_case_documents(),
        (1, "12 + 3 = … € \U0001f600"),
        (2, generate_language_text("xb", -1, 40_000)),
    ]
    rows = collect_results(identify_languages(make_documents_df(spark, docs), model))
    assert len(rows) == len(docs)
    for row in rows:
        if any(character.isalpha() for character in row["text"] or ""):
            assert row["lang_pred"] in SYLLABLES and 1 / 3 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["spans"]) == (
                UNDETERMINED,
                0,
                [],
            )
    assert [row["lang_pred"] for row in rows if row["doc_id"] == 2] == ["xb"]


def test_empty_training_set_or_input(spark, model):
    empty_model = train_language_model(make_documents_df(spark, [], "lang"))
    (row,) = collect_results(
        identify_languages(make_documents_df(spark, [(1, "words")]), empty_model)
    )
    assert row["lang_pred"] == UNDETERMINED
    assert (
        collect_results(identify_languages(make_documents_df(spark, []), model)) == []
    )


def test_job_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )

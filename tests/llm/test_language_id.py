"""Test language identification accuracy and calibration on held-out data in three synthetic languages."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from cohortspark.llm.language_id import (
    LanguageModel,
    TrainingConfig,
    drop_rejected,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, generate_text

SYLLABLES = {
    "aa": "ka lo mi su ta ri en or",
    "bb": "ka lo sch ü ung ei en or",
    "cc": "ka mi eau é que oi en or",
}
TRAINING = TrainingConfig(passages=6000)


def make_labelled_rows(seed, n_rows, max_words):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), k=n_rows)
    return [
        (doc_id, generate_text(rng, rng.randint(1, max_words), SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training_docs(spark):
    rows = make_labelled_rows(0, 600, 150)
    edge_cases = [(None, None, "aa"), (1, "123", "dd"), (2, "ka lo", None)]
    return documents(spark, [*rows, *[rows[0]] * 300, *edge_cases], ", lang string")


@pytest.fixture(scope="module")
def model(training_docs):
    return train_language_model(training_docs, TRAINING)


def test_held_out_documents_are_classified_correctly_and_accepted(spark, model):
    result = identify_languages(
        documents(spark, make_labelled_rows(1, 400, 150), ", lang string"), model
    ).collect()
    assert sorted(model.languages) == list(SYLLABLES)
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in result])
        > 0.98
    )


def test_short_text_scores_are_calibrated_and_rejection_improves_accuracy(spark, model):
    result = identify_languages(
        documents(spark, make_labelled_rows(2, 2000, 3), ", lang string"), model
    ).collect()
    is_correct, is_accepted = np.array(
        [(row.lang_pred == row.lang, not row.rejected) for row in result]
    ).T
    assert np.mean([row.score for row in result]) == pytest.approx(
        is_correct.mean(), abs=0.05
    )
    assert is_correct[is_accepted].mean() > is_correct[~is_accepted].mean() + 0.3


def test_label_noise_does_not_cause_false_rejections(spark):
    rows = [
        (doc_id, text, lang if doc_id % 7 else "aa")
        for doc_id, text, lang in make_labelled_rows(6, 900, 150)
    ]
    model = train_language_model(documents(spark, rows, ", lang string"), TRAINING)
    result = identify_languages(
        documents(spark, make_labelled_rows(7, 400, 150), ", lang string"), model
    ).collect()
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in result])
        > 0.97
    )


def test_handles_edge_case_rows_and_unknown_scripts(spark, model):
    rng = random.Random(3)
    mixed_text = f"{generate_text(rng, 4000, SYLLABLES['aa'])} {generate_text(rng, 40_000, SYLLABLES['cc']).upper()}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ..."),
        (4, "это не тот язык"),
        (5, mixed_text),
        (5, mixed_text),
    ]
    docs = documents(spark, rows)
    result = sorted(
        identify_languages(docs, model).collect(), key=lambda row: row.doc_id
    )
    assert [(row.lang_pred, row.score, row.rejected) for row in result[:3]] == [
        ("und", 0, True)
    ] * 3
    assert result[3].rejected and result[3].lang_pred in SYLLABLES
    assert (
        result[4] == result[5]
        and result[4].lang_pred == "cc"
        and [result[4][name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
    )
    accepted_df = drop_rejected(docs, model)
    assert accepted_df.columns == docs.columns and [
        row.doc_id for row in accepted_df.collect()
    ] == [5, 5]


def test_rejects_unseen_language_and_random_letters(spark, model):
    rng = random.Random(5)
    out_of_distribution_texts = [
        generate_text(rng, 300, "vy zy bra wak pij dox fu"),
        generate_text(rng, 300, " ".join(string.ascii_lowercase)),
    ]
    assert (
        drop_rejected(
            documents(spark, list(enumerate(out_of_distribution_texts))), model
        ).collect()
        == []
    )


def test_predictions_are_independent_of_batching(model):
    texts = [text for _, text, _ in make_labelled_rows(4, 20, 3)]
    unbatched_probs = np.concatenate(
        [model.probabilities(pa.array([text])) for text in texts]
    )
    np.testing.assert_allclose(
        model.probabilities(pa.array(texts)), unbatched_probs, atol=1e-6
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = LanguageModel.load(spark, str(tmp_path / "model"))
    texts = pa.array(["ka lo", "schung ei"])
    assert (loaded.languages, loaded.threshold) == (model.languages, model.threshold)
    np.testing.assert_array_equal(
        loaded.probabilities(texts), model.probabilities(texts)
    )


def test_training_is_independent_of_partitioning(training_docs, model):
    np.testing.assert_array_equal(
        train_language_model(training_docs.coalesce(1), TRAINING).weights, model.weights
    )


def test_handles_empty_and_single_row_training_sets(spark):
    docs = documents(spark, [(1, "word", "aa")], ", lang string")
    empty_model = train_language_model(docs.limit(0))
    single_row_model = train_language_model(docs)
    assert identify_languages(docs, empty_model).first()[-3:] == ("und", 0, True)
    assert identify_languages(docs, single_row_model).first()[-3:] == (
        "aa",
        pytest.approx(1, abs=0.01),
        False,
    )
    assert identify_languages(docs.limit(0), single_row_model).collect() == []

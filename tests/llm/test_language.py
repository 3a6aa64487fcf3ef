import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from lakelayers.llm.language import (
    Ftrl,
    TrainingConfig,
    fit_temperature,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from lakelayers.llm.queries import is_held_out, predicted_languages, read_table
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_query_plan

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_language_model(
        read_table(spark, sample, "documents").filter(~is_held_out())
    )


@pytest.fixture(scope="module")
def predictions(spark, sample):
    return sorted(predicted_languages(spark, sample).collect())


def test_ftrl_matches_published_update_rule():
    settings = TrainingConfig(learning_rate=0.5, smoothing=1.0, l1=0.3, l2=0.2)
    learner = Ftrl(6, 3, settings)
    z = np.zeros((6, 3))
    n = np.zeros((6, 3))

    def compute_weight(i, k):
        thresholded_z = z[i, k] - math.copysign(0.3, z[i, k])
        return (
            0
            if abs(z[i, k]) <= 0.3
            else -thresholded_z / ((1 + math.sqrt(n[i, k])) / 0.5 + 0.2)
        )

    rng = np.random.default_rng(0)
    for _ in range(40):
        features, values, label = rng.permutation(6)[:3], rng.random(3), rng.integers(3)
        learner.update(features, values, label)
        exp_logits = [
            math.exp(sum(compute_weight(i, k) * x for i, x in zip(features, values)))
            for k in range(3)
        ]
        for i, x in zip(features, values):
            for k in range(3):
                gradient = (exp_logits[k] / sum(exp_logits) - (k == label)) * x
                z[i, k] += gradient - (
                    math.sqrt(n[i, k] + gradient**2) - math.sqrt(n[i, k])
                ) / 0.5 * compute_weight(i, k)
                n[i, k] += gradient**2
    expected = np.array([[compute_weight(i, k) for k in range(3)] for i in range(6)])
    assert learner.weights(np.arange(6)) == pytest.approx(expected, abs=1e-5)
    assert 0 < np.count_nonzero(expected) < expected.size


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5_000, 4)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)


def test_held_out_predictions_are_accurate_and_calibrated(sample, predictions):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_table(sample, "documents")
    }
    assert [row.doc_id for row in predictions] == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert accuracy >= 0.98 and np.mean(
        [row.score for row in held_out]
    ) == pytest.approx(accuracy, abs=0.05)


def test_predictions_are_independent_of_held_out_labels_source_and_partitioning(
    spark, sample, predictions, tmp_path
):
    overrides = {
        "lang": when(is_held_out(), "wrong").otherwise(col("lang")),
        "source": lit("other"),
    }
    read_table(spark, sample, "documents").withColumns(overrides).repartition(
        5
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(predicted_languages(spark, str(tmp_path)).collect()) == predictions


def test_subsampled_training_stays_accurate_and_computes_idf_on_all_rows(
    spark, sample, model
):
    df = read_table(spark, sample, "documents")
    subsampled_model = train_language_model(
        df.filter(~is_held_out()), TrainingConfig(max_examples=60)
    )
    assert np.array_equal(subsampled_model.tf_idf.idf, model.tf_idf.idf)
    assert (
        identify_language(df, subsampled_model).filter("lang_pred = lang").count()
        > 0.95 * df.count()
    )


def test_l1_regularization_produces_sparse_weights(model):
    assert (
        100
        < np.count_nonzero(model.weights)
        < 0.7 * np.count_nonzero(model.tf_idf.idf) * len(model.languages)
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, sample, model):
    sample_rows = read_sample_table(sample, "documents")
    english, german = (
        " ".join(row["text"] for row in sample_rows if row["lang"] == lang)
        for lang in ("en", "de")
    )
    long_text = english[:8_000] + german
    df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 3 🙂"),
            (None, long_text * 4),
            (None, long_text * 4),
            (5, "語"),
        ],
    )
    actual = to_multiset(
        identify_language(df, model).filter("doc_id < 5"),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert actual == {(1, "und", 0.0): 1, (2, "und", 0.0): 1, (3, "und", 0.0): 1}
    assert to_multiset(
        identify_language(df, model).filter("doc_id IS NULL"), "lang_pred"
    ) == {("de",): 2}
    assert (
        identify_language(df, model).filter("doc_id = 5").first().lang_pred
        in model.languages
    )
    assert to_multiset(filter_by_language_score(df, model, 0.8), "doc_id") == {
        (None,): 2
    }
    assert (
        get_query_plan(filter_by_language_score(df, model)).count("ArrowEvalPython")
        == 1
    )


def test_training_with_zero_one_and_too_many_languages(spark):
    unusable_df = make_documents_df(
        spark, [(None, "en"), ("123", "en"), ("words", None)], LABELLED_SCHEMA
    )
    assert to_multiset(
        identify_language(unusable_df, train_language_model(unusable_df)), "lang_pred"
    ) == {("und",): 3}
    monolingual_df = make_documents_df(
        spark, [("same words", "en")] * 50, LABELLED_SCHEMA
    )
    assert to_multiset(
        identify_language(monolingual_df, train_language_model(monolingual_df)),
        "lang_pred",
        "score",
    ) == {("en", 1.0): 50}
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(
            make_documents_df(spark, [("a", "en"), ("b", "de")], LABELLED_SCHEMA),
            TrainingConfig(max_languages=1),
        )


def test_handles_empty_input_and_conflicting_columns(spark, model):
    df = with_conflicting_columns(
        make_documents_df(
            spark, [("the words", "en"), ("die Wörter", "de")], LABELLED_SCHEMA
        )
    )
    assert (
        identify_language(df.limit(0), train_language_model(df.limit(0))).collect()
        == []
    )
    assert_input_columns_preserved(
        identify_language(df, train_language_model(df)), ["lang_pred", "score"]
    )
    assert_input_columns_preserved(filter_by_language_score(df, model, 0))

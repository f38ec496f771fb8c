import random

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_gradients_match,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from zonecast.llm import queries, toxicity
from zonecast.llm.gru import RecurrentPass, initial_weights
from zonecast.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity
from zonecast.session import create_local_dataframe

# Synthetic words that stand in for real insults.
INSULTS = ["grobnak", "grobnul", "grobnish", "snarfwit", "blagdo"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 30 + seed % 150).split()
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 5 == 0 else generate_text(i, 30 + i % 150))
        for i in range(600)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (None, 1),
        (1, None),
        (5, 1),
        (9000, 1),
        (9002, 0),
    ]
    return make_documents_df(
        spark, rows + make_edge_case_documents()
    ), create_local_dataframe(spark, labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in initial_weights(4, 3, rng).items()
    }
    inputs = rng.normal(size=(6, 4, 3))
    mask = np.arange(6)[:, None] < [6, 1, 4]
    d_logits = rng.normal(size=3)
    gradients, d_inputs = RecurrentPass(weights, inputs, mask).gradients(d_logits)
    assert_gradients_match(
        lambda: RecurrentPass(weights, inputs, mask).logits @ d_logits,
        weights | {"inputs": inputs},
        gradients | {"inputs": d_inputs},
    )


def test_classifies_holdout_documents_accurately(labelled, model):
    holdout_df = score_toxicity(labelled[0], model).filter("doc_id BETWEEN 400 AND 599")
    assert holdout_df.filter("(score >= 0.5) = (doc_id % 5 = 0)").count() >= 198


def test_detects_insults_in_long_texts_and_with_unseen_spellings(spark, model):
    long_text = generate_text(700, 20_000)
    texts = [
        long_text,
        f"{long_text} Blagdo!",
        f"“SNARFWIT” {long_text}",
        f"{generate_text(701, 40)} grobnaks, grobnulish",
    ]
    scores_df = score_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
    actual = collect_sorted_rows(scores_df, "doc_id", "score >= 0.5", "passage")
    assert [is_toxic for _, is_toxic, _ in actual] == [False, True, True, True]
    assert actual[1][2].endswith("blagdo")


def test_handles_edge_case_documents(spark, model):
    result_df = score_toxicity(
        make_documents_df(spark, make_edge_case_documents()), model
    )
    assert result_df.filter("score BETWEEN 0 AND 0.5").count() == len(
        make_edge_case_documents()
    )
    assert (
        collect_sorted_rows(result_df.filter("nvl(text, '') RLIKE '^\\\\s*$'"), "score")
        == [(0.0,)] * 4
    )
    assert (
        result_df.select("text", "score").distinct().count()
        == result_df.select("text").distinct().count()
    )
    assert_extra_columns_preserved(result_df)
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0


def test_model_trained_without_labels_flags_no_documents(labelled):
    docs_df, labels_df = labelled
    assert (
        score_toxicity(docs_df, fit_toxicity(docs_df, labels_df.limit(0)))
        .filter("score >= 0.5")
        .count()
        == 0
    )


def test_training_sample_respects_row_and_byte_limits(labelled):
    assert [
        len(texts)
        for texts in toxicity._sample_training_texts(
            *labelled, ToxicitySettings(rows_per_class=10)
        )
    ] == [10, 10]
    sample = toxicity._sample_training_texts(
        *labelled, ToxicitySettings(sample_bytes=20_000)
    )
    assert (
        15_000
        < sum(len(text.as_py().encode()) for texts in sample for text in texts)
        <= 20_000
    )


def test_toxicity_scores_query_is_accurate_on_holdout_fold(spark, larger_dir):
    labels_df = queries.read_corpus_table(spark, larger_dir, "labels")
    holdout_df = (
        queries.toxicity_scores(spark, larger_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert holdout_df.selectExpr("avg(int(predicted = toxic))").first()[0] >= 0.95

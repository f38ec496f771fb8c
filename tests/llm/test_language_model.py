import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_gradients_match,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from zonecast.llm import queries, queries_sql
from zonecast.llm.attention import AttentionPass, init_weights
from zonecast.llm.language_model import (
    ModelSettings,
    fit_language_model,
    score_documents,
)
from zonecast.llm.rows import select_with_doc_key
from zonecast.llm.subwords import SubwordTokenizer
from zonecast.llm.unigram import count_words
from zonecast.llm.words import tokenize_on_whitespace
from zonecast.session import checkpoint

SMALL_MODEL_SETTINGS = ModelSettings(
    window=8,
    stride=5,
    symbols=64,
    classes=8,
    phases=2,
    shard_tokens=20_000,
    batch_windows=16,
)


@pytest.fixture(scope="module")
def subwords():
    return SubwordTokenizer()


@pytest.fixture(scope="module")
def model(spark, subwords):
    docs = make_documents_df(spark, [(i, generate_text(i, 100)) for i in range(100)])
    texts = select_with_doc_key(docs, lit(True).alias("training"), col("text"))
    return fit_language_model(
        checkpoint(count_words(texts, subwords.encode)), subwords, SMALL_MODEL_SETTINGS
    )


def test_subword_encoding_round_trips_normalized_text(subwords):
    texts = [text for _, text in make_edge_case_documents()]
    id_to_piece = {rank: piece for piece, rank in subwords._ranks.items()} | {
        subwords.end: b"\n"
    }
    encoded = subwords.encode(tokenize_on_whitespace(pa.array(texts))).to_pylist()
    decoded = [
        b"".join(id_to_piece[token] for token in np.frombuffer(ids, subwords.id_type))
        for ids in encoded
    ]
    assert decoded == [
        b" ".join([b"", *(text or "").encode().lower().split()]) + b"\n"
        for text in texts
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: 2 * value.astype(float)
        for name, value in init_weights(9, 5, 4, 6, seed=1).items()
    }
    symbols = rng.integers(9, size=(3, 6))
    classes = rng.integers(5, size=(3, 6))
    loss_mask = rng.random((3, 6)) < 0.7
    gradients = AttentionPass(weights, symbols).gradients(classes, loss_mask)
    assert_gradients_match(
        lambda: -AttentionPass(weights, symbols)
        .log_probabilities(classes)[loss_mask]
        .mean(),
        weights,
        gradients,
    )


def test_batched_windows_score_each_token_once_with_causal_context(model, subwords):
    sequences = [
        [*range(300, 300 + length), subwords.end]
        for length in (0, 1, 7, 8, 12, 13, 140)
    ]
    lexicon, expected = model.lexicon, []
    for ids in sequences:
        symbols = lexicon.symbol[[subwords.end, *ids]]
        log_prob = 0.0
        for pos, token in enumerate(ids):
            start = (
                0
                if pos < SMALL_MODEL_SETTINGS.window
                else (
                    (pos - SMALL_MODEL_SETTINGS.window) // SMALL_MODEL_SETTINGS.stride
                    + 1
                )
                * SMALL_MODEL_SETTINGS.stride
            )
            context = np.pad(
                symbols[start : pos + 1],
                (0, start + SMALL_MODEL_SETTINGS.window - pos - 1),
            )[None]
            target = np.full_like(context, lexicon.symbol_class[symbols[pos + 1]])
            log_prob += AttentionPass(model.weights, context).log_probabilities(target)[
                0, pos - start
            ]
            log_prob += (
                lexicon.log_pair[symbols[pos], symbols[pos + 1]]
                + lexicon.log_member[token]
            )
        expected.append(log_prob / np.log(10))
    actual = model.log10_probabilities(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-5)


def test_next_subword_probabilities_sum_to_one(model):
    lexicon = model.lexicon
    n_classes = model.weights["output"].shape[1]
    context = np.tile(np.arange(SMALL_MODEL_SETTINGS.window), (n_classes, 1))
    class_log_probs = AttentionPass(model.weights, context).log_probabilities(
        np.indices(context.shape)[0]
    )[:, -1]
    log_probs = (
        class_log_probs[lexicon.symbol_class[lexicon.symbol]]
        + lexicon.log_pair[context[0, -1], lexicon.symbol]
    )
    assert np.exp(log_probs + lexicon.log_member, dtype=float).sum() == pytest.approx(
        1, abs=1e-3
    )


def test_attention_learns_dependency_between_non_adjacent_words(spark):
    def make_text(seed: int, matched: bool) -> str:
        rng = random.Random(seed)
        colours = ["red", "blue", "green"]
        nouns = ["car", "sea", "tree"]
        return " ".join(
            f"{colours[n]} and {nouns[n - (not matched)]}"
            for n in rng.choices(range(3), k=60)
        )

    rows = [(i, make_text(i, True)) for i in range(300)] + [
        (1000, make_text(1000, True)),
        (1001, make_text(1000, False)),
    ]
    docs = make_documents_df(spark, rows)
    scores = collect_sorted_rows(
        score_documents(docs, col("doc_id") < 1000, SMALL_MODEL_SETTINGS),
        "doc_id",
        "score",
        "base_score",
    )
    (_, matched_score, base_score), (_, mismatched_score, _) = scores[-2:]
    assert matched_score > 1.3 * 60 * np.log10(1 / 3) > base_score
    assert mismatched_score < 2 * matched_score
    repartitioned_result = score_documents(
        docs.repartition(7), col("doc_id") < 1000, SMALL_MODEL_SETTINGS
    )
    repartitioned_scores = collect_sorted_rows(
        repartitioned_result, "doc_id", "score", "base_score"
    )
    np.testing.assert_allclose(repartitioned_scores, scores, rtol=1e-4)


def test_learned_classes_separate_two_languages(spark, subwords):
    languages = [
        "red blue green car sea tree house water".split(),
        "und der die das ist nicht mit auf".split(),
    ]
    rows = [
        (
            i,
            " ".join(
                random.Random(i).choices(languages[i % 2], range(8, 0, -1), k=200)
            ),
        )
        for i in range(60)
    ]
    texts = select_with_doc_key(
        make_documents_df(spark, rows), lit(True).alias("training"), col("text")
    )
    lexicon = fit_language_model(
        checkpoint(count_words(texts, subwords.encode)), subwords, SMALL_MODEL_SETTINGS
    ).lexicon
    ids_per_language = (
        [subwords._ranks[f" {word}".encode()] for word in words] for words in languages
    )
    english_classes, german_classes = (
        set(lexicon.symbol_class[lexicon.symbol[ids]]) for ids in ids_per_language
    )
    assert (
        not english_classes & german_classes
        and len(english_classes | german_classes) == SMALL_MODEL_SETTINGS.classes
    )


def test_handles_empty_training_set_and_empty_input(spark):
    result = score_documents(
        make_documents_df(spark, make_edge_case_documents()),
        lit(None).cast("boolean"),
        SMALL_MODEL_SETTINGS,
    )
    assert collect_sorted_rows(result, "train_tokens", "n_known", "score < 0") == [
        (0, 0, True)
    ] * len(make_edge_case_documents())
    assert_extra_columns_preserved(result)
    assert (
        score_documents(
            make_documents_df(spark, []), lit(True), SMALL_MODEL_SETTINGS
        ).count()
        == 0
    )


def test_scores_query_matches_reference_sql_with_edge_case_rows(spark, corpus_dir):
    result = queries.language_model_scores(spark, corpus_dir)
    assert_same_rows(
        result.drop("score", "n_subwords"),
        run_sql(corpus_dir, queries_sql.UNIGRAM_SCORES),
    )
    assert (
        result.filter("score < 0 AND score > -30 * n_subwords").count()
        == result.count()
    )

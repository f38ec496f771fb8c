import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from zonecast.llm import queries
from zonecast.llm.mixing import MixtureLevel, allocate_leaf_budgets, mix_sources
from zonecast.session import create_local_dataframe

LEVELS = [
    MixtureLevel("domain", {"web": 1, "books": 1, "spam": 0}),
    MixtureLevel("lang"),
    MixtureLevel("source", {"big": 3}),
]


def collect_budgets(
    spark,
    token_counts: dict[str, int],
    total_tokens: int,
    max_epochs: float = 1,
    levels=LEVELS,
) -> dict[str, int]:
    leaves = create_local_dataframe(
        spark,
        [(path.split("/"), n) for path, n in token_counts.items()],
        "path array<string>, tokens long",
    )
    return {
        "/".join(row.path): row.budget
        for row in allocate_leaf_budgets(
            leaves, levels, total_tokens, max_epochs
        ).collect()
    }


@pytest.mark.parametrize(
    "small, big, french, expected",
    [
        (900, 900, 900, [50, 150, 200, 400]),
        (10, 900, 900, [10, 190, 200, 400]),
        (10, 20, 900, [10, 20, 370, 400]),
        (10, 20, 30, [10, 20, 30, 740]),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, small, big, french, expected
):
    token_counts = {
        "web/en/small": small,
        "web/en/big": big,
        "web/fr/a": french,
        "books/en/b": 900,
        "spam/en/c": 900,
    }
    assert collect_budgets(spark, token_counts, 800) == dict(
        zip(token_counts, [*expected, 0])
    )


def test_integer_budgets_sum_to_total_unless_capped_by_max_epochs(spark):
    rng = random.Random(1)
    token_counts = {
        f"d{i % 3}/l{i % 5}/s{i}": rng.choice([7, 300, 20_000]) + i for i in range(40)
    }
    levels = [
        MixtureLevel(name, {f"{name}{i}": rng.random() for i in range(40)})
        for name in "dls"
    ]
    budgets = collect_budgets(spark, token_counts, 100_003, 1.5, levels)
    assert sum(budgets.values()) == 100_003
    assert all(budgets[path] <= 1.5 * token_counts[path] for path in token_counts)
    assert collect_budgets(spark, token_counts, 10**9, 2, levels) == {
        path: 2 * n for path, n in token_counts.items()
    }


def test_each_leaf_samples_a_prefix_of_its_seeded_epoch_order(spark):
    rows = [
        (i, generate_text(i, 1 + i % 9)) for i in range(6000)
    ] + make_edge_case_documents()
    source = expr(
        "CASE WHEN doc_id % 20 = 0 THEN 'rare' WHEN doc_id % 20 > 2 THEN 'hot' END"
    )
    docs = make_documents_df(spark, rows).withColumn("source", source)
    levels = [MixtureLevel("source", {"hot": 2})]
    sampled_df = mix_sources(docs, levels, total_tokens=20_000, max_epochs=3, seed=7)
    all_epochs_df = mix_sources(
        docs.repartition(5), levels, total_tokens=10**9, max_epochs=3, seed=7
    )
    assert all_epochs_df.count() == 3 * sum(
        bool((text or "").split()) for _, text in rows
    )

    columns = ("source", "epoch", "order_key", "n_tokens")
    budgets = dict(collect_sorted_rows(sampled_df, "source", "leaf_budget"))
    tokens_used, expected = defaultdict(int), []
    for row in collect_sorted_rows(all_epochs_df, *columns):
        if tokens_used[row[0]] < budgets[row[0]] or row == expected[-1]:
            expected.append(row)
            tokens_used[row[0]] += row[3]
    assert sum(budgets.values()) == 20_000
    assert collect_sorted_rows(sampled_df, *columns) == expected
    assert collect_sorted_rows(
        mix_sources(docs, levels, 20_000, 3, seed=8), "doc_id"
    ) != collect_sorted_rows(sampled_df, "doc_id")
    assert_extra_columns_preserved(sampled_df)


def test_handles_empty_input_and_rejects_negative_weight(spark):
    assert (
        mix_sources(make_documents_df(spark, []), [MixtureLevel("block")]).count() == 0
    )
    with pytest.raises(ValueError):
        MixtureLevel("source", {"a": -1})


def test_source_mixture_query_matches_domain_weights_without_python_udfs(
    spark, larger_dir
):
    sampled_df = queries.source_mixture(spark, larger_dir)
    assert not any(
        node in sampled_df._jdf.queryExecution().toString()
        for node in ("Python", "Arrow", "Pandas")
    )
    leaves = sampled_df.select("domain", "lang", "source", "leaf_budget").distinct()
    domain_budgets = dict(
        collect_sorted_rows(leaves.groupBy("domain").sum("leaf_budget"))
    )
    total = sum(domain_budgets.values())
    assert {name: n / total for name, n in domain_budgets.items()} == pytest.approx(
        queries.DOMAIN_WEIGHTS, abs=0.01
    )

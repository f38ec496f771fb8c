"""Small test corpora and shared assertions. All text is synthetic."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from zonecast.session import create_local_dataframe

# Column names that collide with the operators' intermediate columns or need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "doc_rank",
    "text_hash",
    "block",
    "data",
    "member",
    "tokens",
    "found",
    "first",
    "a.b",
]


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "nu", "ré", "so", "tü", "va", "xe", "zi"]
    return " ".join(
        "".join(syllables[int(d)] for d in str(rng.randrange(vocab_size)))
        for _ in range(n_words)
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return rows covering nulls, blanks, unusual characters, a very long text, and duplicate rows and ids."""
    shared_text = generate_text(1, 40)
    texts = [
        None,
        "",
        " \t\n\x0b",
        "One",
        "one",
        "\U0001f600   ü\x00" * 30,
        "z" * 3000,
        generate_text(2, 30_000),
        shared_text,
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(3, 40)),
        (None, shared_text),
        (None, generate_text(4, 40)),
        (None, None),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows, with ``CONFLICTING_COLUMNS`` added."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(result: DataFrame) -> None:
    assert len(set(result.columns)) == len(result.columns)
    assert set(
        result.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).first()
    ) == {"extra"}


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def assert_gradients_match(
    loss_fn, params: dict[str, np.ndarray], gradients: dict[str, np.ndarray]
) -> None:
    """Check each gradient against a central finite difference of ``loss_fn()`` along a random direction."""
    rng = np.random.default_rng(0)
    for name, param in params.items():
        perturbation = 1e-6 * rng.normal(size=param.shape)
        param += perturbation
        loss_plus = loss_fn()
        param -= 2 * perturbation
        loss_minus = loss_fn()
        param += perturbation
        np.testing.assert_allclose(
            np.sum(gradients[name] * perturbation),
            (loss_plus - loss_minus) / 2,
            rtol=1e-4,
            err_msg=name,
        )

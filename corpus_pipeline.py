"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage reads the previous stage's full output from a Parquet table in the shared directory, so losing an
executor recomputes at most one stage. Run it with ``python corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from zonecast.llm.decontamination import find_contamination
from zonecast.llm.jaccard import drop_near_duplicates
from zonecast.llm.mixing import mix_sources
from zonecast.llm.queries import read_corpus_table, standard_mixture
from zonecast.llm.rows import unpack_row, pack_row
from zonecast.llm.scratch import Scratch
from zonecast.llm.secrets import redact_secrets
from zonecast.llm.toxicity import fit_toxicity, score_toxicity
from zonecast.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier fitted on the labels in ``sf_dir``. Null and empty texts are kept."""
    model = fit_toxicity(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return unpack_row(
        score_toxicity(docs.select("text", pack_row()), model).filter("score < 0.5"), {}
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest-id row per cluster. Null and empty texts are kept."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        docs.select("doc_id", "text", pack_row()), benchmark
    )
    return unpack_row(flagged_df.filter("NOT contaminated"), {})


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``, keeping every row. Null and empty texts are unchanged."""
    redacted_df = redact_secrets(docs.select("text", pack_row()))
    n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
        col("row.n_chars")
    )
    row = col("row").withField("n_chars", n_chars).withField("text", col("text"))
    return unpack_row(redacted_df.select(row.alias("row")), {})


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mixture, one row per document and ``epoch``. Null and empty texts are never sampled."""
    return mix_sources(docs, standard_mixture()).drop("path", "leaf_budget")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels`` and ``benchmark``.

    Extra columns pass through, and empty input produces empty output. See each stage's operator for how it
    handles null ids and duplicate rows.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for name, stage in STAGES:
            materialize = scratch.result if name == STAGES[-1][0] else scratch.table
            docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
            scratch.drop(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mixture")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )

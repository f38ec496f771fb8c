import os
import subprocess
import sys
from pathlib import Path
from textwrap import dedent

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    mutate_text,
    make_edge_case_documents,
    generate_text,
)
from zonecast.llm.queries import read_corpus_table
from zonecast.session import create_local_dataframe

# The toxic text and the credential are synthetic test data.
TOXIC, ORIGINAL, COPY, NEAR_COPY, LEAK, SECRET = range(20_000, 20_006)


@pytest.fixture(scope="module")
def planted(spark, larger_dir):
    benchmark_text = read_corpus_table(spark, larger_dir, "benchmark").first().text
    rows = [
        (TOXIC, f"{generate_text(80, 2000)} you stupid, worthless clown"),
        (ORIGINAL, generate_text(81, 300)),
        (COPY, generate_text(81, 300)),
        (NEAR_COPY, mutate_text(generate_text(81, 300), 1, 3)),
        (LEAK, f"{generate_text(82, 300)} {benchmark_text} {generate_text(83, 300)}"),
        (SECRET, 'db_password = "n0t!real"'),
    ]
    injected_df = create_local_dataframe(
        spark, rows + make_edge_case_documents(), "doc_id long, text string"
    )
    docs = read_corpus_table(spark, larger_dir, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    return docs.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in [*CONFLICTING_COLUMNS, "score", "contaminated"]
        ),
    )


def test_each_stage_drops_or_redacts_its_injected_documents(
    spark, larger_dir, planted, tmp_path
):
    docs, dropped_ids = planted, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, larger_dir).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.dtypes == planted.dtypes
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        }
        assert len(dropped_ids[name]) < 0.2 * docs.count()
        docs = output_df
    assert {
        name: ids & set(range(TOXIC, SECRET + 1)) for name, ids in dropped_ids.items()
    } == {
        "toxicity": {TOXIC},
        "near_duplicates": {COPY, NEAR_COPY},
        "decontamination": {LEAK},
        "secrets": set(),
    }
    assert collect_sorted_rows(
        docs.filter(col("doc_id") == SECRET), "text", "n_chars"
    ) == [('db_password = "[SECRET]"', 24)]
    assert_extra_columns_preserved(corpus_pipeline.mix(spark, docs, larger_dir))


def test_every_stage_handles_empty_input(spark, larger_dir, planted):
    assert [
        stage(spark, planted.limit(0), larger_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5


def test_pipeline_runs_end_to_end_with_edge_case_rows(spark, corpus_dir):
    mixture = corpus_pipeline.run(spark, corpus_dir)
    assert 100 < mixture.count() == mixture.select("text", "epoch").distinct().count()


def test_jobs_run_without_package_installed_on_executors(sample_dir, tmp_path):
    script = f"""
        import sys
        sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
        import corpus_pipeline
        from zonecast.llm import queries
        from zonecast.session import build_session
        spark = build_session(settings={{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
        jobs = corpus_pipeline.run, queries.repeated_passages, queries.language_model_scores, queries.archived_pages
        assert all(job(spark, {sample_dir!r}).collect() for job in jobs)"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", dedent(script)],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=600,
    )

"""End-to-end CLI tests, from monthly file ingestion to request scoring."""

import logging
from pathlib import Path

import pytest

from tests.builders import YELLOW_TRIP_ROWS, write_sample_trip_files, write_trip_file
from zonecast.cli import build_parser, main, list_builtin_queries
from zonecast.plans.inputs import get_trip_source
from zonecast.sources.landing import land_all_files
from zonecast.sources.stored import read_stored_table

TRAIN_COMMAND = """train --processed {tmp}/tables --weather {data}/weather_responses.parquet
    --model {tmp}/model --trees 2 --depth 2"""


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    return lambda command: main(
        [arg.format(data=sample_dir, tmp=tmp_path) for arg in command.split()]
    )


def test_prepare_train_and_score(spark, run, sample_dir, tmp_path, caplog, capsys):
    land_all_files(get_trip_source(spark, sample_dir), f"{tmp_path}/landing")
    with caplog.at_level(logging.INFO, "zonecast"):
        assert (
            run(
                "prepare --trips {tmp}/landing --output {tmp}/tables --cutoff 2025-02-15"
            )
            == 0
        )
        assert run(f"{TRAIN_COMMAND} --location elsewhere") == 1
        assert run(TRAIN_COMMAND) == 0
    assert "no training row is complete" in capsys.readouterr().err
    assert all(
        phrase in caplog.text
        for phrase in ("Wrote train", "of them complete", "hour_cos", "Holdout MAE")
    )

    assert (
        run(
            "score --requests {data}/api_requests.parquet --model {tmp}/model --output {tmp}/answers"
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/answers/scores")
        .filter("prediction IS NOT NULL")
        .count()
        > 100
    )


def test_load_withdraw_and_correct_monthly_file(spark, run, tmp_path):
    def run_and_sum_demand(command: str) -> int:
        assert run(f"{command} --store {{tmp}}/panel") == 0
        return (
            read_stored_table(spark, f"{tmp_path}/panel")
            .groupBy()
            .sum("demand")
            .first()[0]
        )

    write_sample_trip_files(tmp_path / "in")
    assert run_and_sum_demand("load-trips --trips {tmp}/in") == 12
    assert run_and_sum_demand("withdraw-trips --feed yellow --month 2025-02") == 6
    write_trip_file(
        tmp_path / "in" / "yellow_tripdata_2025-02.parquet", YELLOW_TRIP_ROWS[:2]
    )
    assert (
        run_and_sum_demand(
            "correct-trips --trips {tmp}/in --feed yellow --month 2025-02 --revision 1"
        )
        == 8
    )


def test_train_without_prepared_tables_fails_with_helpful_error(run, capsys):
    assert run(TRAIN_COMMAND) == 1
    assert "run the prepare job first" in capsys.readouterr().err


def test_runs_query_by_name_and_writes_output(spark, run, tmp_path):
    assert run("query build_city_weather --data {data} --output {tmp}") == 0
    assert spark.read.parquet(f"{tmp_path}/build_city_weather").count() == 8641


@pytest.mark.parametrize(
    "words",
    [["--help"], ["query", "--help"], ["query", "forecast_intervals", "--help"]],
)
def test_help_exits_successfully(words):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args(words)
    assert exc_info.value.code == 0


def test_all_builtin_queries_are_documented():
    query_docs = Path(__file__).parents[1].joinpath("QUERIES.md").read_text()
    assert [
        query.__name__
        for query in list_builtin_queries()
        if f"`{query.__name__}`" not in query_docs
    ] == []

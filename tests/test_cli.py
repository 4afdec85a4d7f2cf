from __future__ import annotations

import pytest

from riskward.cli import main
from tests.support import data_dir, make_request, collect_sorted_tuples, write_table


def test_batch_job_accepts_parameter_and_writes_csv(spark, out):
    main(
        [
            "non_numeric_top_columns",
            "--data",
            data_dir("sf0.001"),
            "--set",
            "count=3",
            "--result",
            f"{out}.csv",
        ]
    )
    assert collect_sorted_tuples(
        spark.read.csv(f"{out}.csv", header=True).select("place")
    ) == [("1",), ("2",), ("3",)]


def test_archive_job_can_rerun_on_same_output_dir(spark, out, capsys):
    for _ in range(2):
        main(["payload_archive", "--data", data_dir("sf0.001"), "--out", out])
        assert "batch_no" in capsys.readouterr().out


def test_input_model_and_output_paths_are_set_independently(spark, tmp_path, out):
    cells_path = write_table(
        tmp_path / "cells.parquet",
        "report_cells",
        [{"row_id": 1, "export_id": 5, "age": "{70}"}],
    )
    trees_path = f"{data_dir('sf0.001')}/model_trees.parquet"
    main(
        [
            "aki_scoring",
            "--table",
            f"report_cells={cells_path}",
            "--table",
            f"model_trees={trees_path}",
            "--out",
            out,
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out}/responses").select("export_id", "scored")
    ) == [(5, 1)]


def test_streaming_job_processes_available_data_and_terminates(spark, tmp_path, out):
    write_table(
        tmp_path / "log/0.parquet",
        "payload_log",
        [(1, 1, make_request(["7", "8"]), None, None)],
    )
    main(
        [
            "stream_request_health",
            "--table",
            f"payload_log={tmp_path / 'log'}",
            "--out",
            out,
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out}/hours/changes").select("ok", "entities")
    ) == [(1, 2)]


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["cohort_overlap", "--out", "unused"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(spark, arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "riskward: error" in capsys.readouterr().err

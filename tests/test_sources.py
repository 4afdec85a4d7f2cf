"""Tests for export format round trips and shared storage behavior."""

from __future__ import annotations

import csv
import json
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from riskward.plans import loading, reconciliation
from riskward.session import collect_with_limit
from riskward.sources import files, storage
from riskward.sources.name_map import NameMap
from riskward.sources.schemas import TABLE_SCHEMAS, to_ddl
from riskward.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    make_df,
    inputs_with,
    collect_dicts,
    collect_sorted_tuples,
    write_table,
)

# Covers blank lines, a line that looks like a data row, and quoted commas.
PREAMBLES = ["Log report\n\nRun by,someone\n\n", '7,8,{},x,y\n"a, b",,\nc\nd\n']


@pytest.fixture
def tiny_splits(spark):
    """Shrink input splits and Arrow batches so records span their boundaries, as they do in large files."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_reports(report_dir: Path, rows: list[dict], line_end: str) -> str:
    report_dir.mkdir()
    for part, preamble in enumerate(PREAMBLES * 6):
        with open(
            report_dir / f"report {part}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            file.write(preamble.replace("\n", line_end))
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerow(name.replace("_", " ").upper() for name in rows[0])
            writer.writerows(row.values() for row in rows[part::12])
    return str(report_dir)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["unix", "windows"])
@pytest.mark.parametrize(
    ("job", "name"),
    [(loading.log_report_load, "payload_log"), (loading.score_log_load, "score_log")],
)
def test_csv_report_load_matches_parquet_load(
    spark, awkward, tmp_path, job, name, line_end
):
    report_dir = write_reports(
        tmp_path / "reports",
        pq.read_table(f"{awkward}/{name}.parquet").to_pylist(),
        line_end,
    )
    assert_tables_equal(job(spark, {name: report_dir}), job(spark, awkward))


def test_reads_cells_spanning_multiple_splits(spark, tiny_splits, tmp_path):
    rng = random.Random(1)
    cells = [
        "".join(
            rng.choices(['"', "\n", "\r\n", ",", "é", "word"], k=rng.randint(1, 40))
        )
        for _ in range(600)
    ]
    cells[300:303] = [
        "no quote on these lines\n" * 500,
        "one line " * 1200,
        '"\n' * 3000,
    ]
    with open(tmp_path / "report.csv", "w", newline="", encoding="utf-8") as file:
        file.write("title\nid,cell,last\n")
        csv.writer(file).writerows((n, cell, "x") for n, cell in enumerate(cells))
    column_types = {"id": "int", "cell": "string", "last": "string"}
    assert [
        row[1]
        for row in collect_sorted_tuples(
            files.read_report(spark, str(tmp_path), column_types, preamble_lines=1)
        )
    ] == cells


def test_csv_round_trip_preserves_multiline_cells(spark, awkward, tiny_splits, out):
    files.write_csv(read_table(spark, awkward, "report_cells").repartition(3), out)
    assert_tables_equal(
        loading.report_cell_values(spark, {"report_cells": out}),
        loading.report_cell_values(spark, awkward),
    )


EDGE_CASE_ROWS = [
    (1, '5 ft 10" tall', "x"),
    (2, "{4\x007}\n", "9/1/2024\r"),
    (3, "a\r\nb\rc", None),
    (4, "\x00", "\r\n"),
]
EDGE_CASE_LINES = [
    '1,5 ft 10" tall,x',
    '2,"{4\x007}\n","9/1/2024\r"',
    '3,"a\r\nb\rc",',
    '4,"\x00","\r\n"',
]
EDGE_CASE_TYPES = {"id": "int", "cell": "string", "last": "string"}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["unix", "windows"])
def test_reads_special_characters_and_unusual_preambles_without_data_loss(
    spark, tmp_path, line_end
):
    def write_file(*header_lines):
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.csv"
        path.write_bytes(
            "".join(
                line + line_end for line in [*header_lines, *EDGE_CASE_LINES]
            ).encode()
        )
        return str(path)

    assert (
        collect_sorted_tuples(
            files.read_csv(spark, write_file("id,cell,last"), EDGE_CASE_TYPES)
        )
        == EDGE_CASE_ROWS
    )
    for header_lines in (
        ['Paper 11" wide', "b", "c", "d", "ID,Cell,Last"],
        ["\ufeffTitle", "", "", "d", "Row,Cell,Last"],
    ):
        assert (
            collect_sorted_tuples(
                files.read_report(spark, write_file(*header_lines), EDGE_CASE_TYPES)
            )
            == EDGE_CASE_ROWS
        )


@pytest.mark.parametrize(
    ("opening", "error"),
    [
        ("a\nb\nc\nd\nid,last,cell", "not in the order"),
        ("a\n\n\nd\nx,y,z", "No header"),
        ('"never closed\nb\nc\nd\nid,cell,last', "No header"),
    ],
)
def test_read_report_rejects_missing_or_misordered_header(
    spark, tmp_path, opening, error
):
    (tmp_path / "report.csv").write_text(opening + "\n1,a,b" * 9)
    with pytest.raises(PythonException, match=error):
        files.read_report(spark, str(tmp_path), EDGE_CASE_TYPES).collect()


@pytest.mark.parametrize("opening_end", ["\n", "\r\n"], ids=["unix", "windows"])
@pytest.mark.parametrize(
    ("read", "preamble"), [(files.read_report, list("abcd")), (files.read_csv, [])]
)
def test_mixed_line_endings_return_all_rows_or_raise(
    spark, tmp_path, read, preamble, opening_end
):
    def write_and_read(
        filename: str, lines: list[str], line_ends: list[str]
    ) -> list[tuple]:
        body = "".join(
            line + line_ends[n % len(line_ends)] for n, line in enumerate(lines)
        )
        (tmp_path / filename).write_bytes(
            opening_end.join([*preamble, "id,cell,last", body]).encode()
        )
        return collect_sorted_tuples(
            read(spark, str(tmp_path / filename), EDGE_CASE_TYPES)
        )

    other_end = "\r\n" if opening_end == "\n" else "\n"
    rows = [
        (n, "a\r\nb\nc", ["9/1/2024", None, "x, y", "x "][n % 4]) for n in range(100)
    ]
    lines = [
        f'{n},"{cell}",' + {None: "", "x, y": '"x, y"'}.get(last, last)
        for n, cell, last in rows
    ]
    assert (
        write_and_read("other.csv", lines, [other_end])
        == write_and_read("both.csv", lines, ["\n", "\r\n", "\r\n\r\n"])
        == rows
    )
    with pytest.raises(ValueError, match="mixes line ends"):
        write_and_read("odd.csv", EDGE_CASE_LINES, [other_end])


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,cell,last\n1,a,b\n")
    (tmp_path / "b.csv").write_text("id,last,cell\n2,b,a\n")
    with pytest.raises(ValueError, match="not all have the same header"):
        files.read_csv(spark, str(tmp_path), EDGE_CASE_TYPES).collect()


def test_csv_round_trip_preserves_special_characters(spark, out):
    files.write_csv(make_df(spark, to_ddl(EDGE_CASE_TYPES), EDGE_CASE_ROWS), out)
    assert (
        collect_sorted_tuples(files.read_csv(spark, out, EDGE_CASE_TYPES))
        == EDGE_CASE_ROWS
    )


def test_unquoted_export_keeps_literal_quotes_and_quarantines_malformed_rows(
    spark, tmp_path, out
):
    path = tmp_path / "export.txt"
    path.write_text(
        ",".join(TABLE_SCHEMAS["unquoted_export"])
        + '\n1, 50,,"2880,ICU,hip\n2,50,60,2,880,ICU,knee"\n3,50\n'
    )
    assert collect_sorted_tuples(
        loading.unquoted_export_read(spark, {"unquoted_export": str(path)}, out)
    ) == [
        (1, 6, True, " 50", None, '"2880', "ICU", "hip"),
        (2, 7, False, None, None, None, None, None),
        (3, 2, False, None, None, None, None, None),
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{out}/quarantine")) == [
        (2, 7, '2,50,60,2,880,ICU,knee"'),
        (3, 2, "3,50"),
    ]


def test_schema_inference_keeps_selected_columns_as_strings(spark, tmp_path):
    path = tmp_path / "cases.csv"
    path.write_text("caseid,Anest Type,age\n1,007,50.5\n")
    assert collect_sorted_tuples(
        files.read_csv_inferred(spark, str(path), as_text=["Anest Type"])
    ) == [(1, "007", 50.5)]


def test_name_map_loads_csv_and_json_and_keeps_first_duplicate(spark, tmp_path):
    header = "entry_no,profile,field_name,display_name,train_name,dtype"
    (tmp_path / "map.csv").write_text(
        f'{header}\n2,feed,b,"X, Y",late,str\n1,feed,a,"X, Y",early,float\n'
    )
    name_map = NameMap.load(spark, {"name_map": str(tmp_path / "map.csv")}, "feed")
    assert name_map.translation("display_name", "train_name") == {"X, Y": "early"}

    entry = dict(zip(header.split(","), [1, "feed", "hep_c", "Hep C", "hep_c", "str"]))
    (tmp_path / "map.json").write_text(
        json.dumps(entry | {"lab_levels": [{"lab_text": "0", "lab_level": 1}]})
    )
    assert NameMap.load(
        spark, {"name_map": str(tmp_path / "map.json")}, "feed"
    ).lab_levels("hep_c") == {"0": 1}


def test_reads_word_vectors_from_single_json_object(spark, tmp_path):
    vectors = {"<unk>": [0.5, -1.0], "hip": [2.0, 0.0]}
    (tmp_path / "vectors.json").write_text(json.dumps(vectors, indent=2))
    assert (
        dict(
            collect_sorted_tuples(
                read_table(
                    spark,
                    {"word_vectors": str(tmp_path / "vectors.json")},
                    "word_vectors",
                )
            )
        )
        == vectors
    )


def test_result_directory_matches_table_and_reports_unreadable_files(
    spark, tmp_path, out
):
    # The first two results are synthetic: a failed run and an empty file.
    results = [("replay_out/row 9001", "scoring failed"), ("replay_out/row 9002", "")]
    results += [
        (path, body or "")
        for path, body in collect_sorted_tuples(
            read_table(spark, inputs_with(), "replay_files")
        )
    ]
    (tmp_path / "replay_out").mkdir()
    for path, body in results:
        (tmp_path / path).write_text(body)

    scores_df = reconciliation.replay_scores(
        spark, inputs_with(replay_files=str(tmp_path / "replay_out")), out
    )
    assert_tables_equal(
        scores_df.drop("file_path"),
        reconciliation.replay_scores(spark, inputs_with()).drop("file_path"),
    )
    unreadable_log_rows = [
        row["log_row"]
        for row in collect_dicts(spark.read.parquet(f"{out}/unreadable_files"))
    ]
    assert unreadable_log_rows.count(9001) == unreadable_log_rows.count(9002) == 1
    assert not {row["log_row"] for row in collect_dicts(scores_df)} & set(
        unreadable_log_rows
    )


def test_read_table_repartitions_only_tables_with_few_small_files(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for part in range(parallelism):
        write_table(
            tmp_path / f"day{part}/outcomes.parquet",
            "case_outcomes",
            [(part, 0.0, 0.0)],
        )
    (tmp_path / "day0/_SUCCESS").touch()
    assert [name for name, _ in storage.iter_data_files(spark, f"{tmp_path}/day0")] == [
        "outcomes.parquet"
    ]
    for path, expect_repartition in (
        (f"{tmp_path}/day0", parallelism > 1),
        (f"{tmp_path}/day*", False),
    ):
        baseline_df, repartitioned_df = (
            read_table(spark, {"case_outcomes": path}, "case_outcomes", flag)
            for flag in (False, True)
        )
        assert baseline_df.sameSemantics(repartitioned_df) != expect_repartition
        assert_tables_equal(repartitioned_df, baseline_df)


def test_save_table_does_not_overwrite_existing_path(spark, out):
    storage.save_table(spark.range(3), out)
    with pytest.raises(AnalysisException):
        storage.save_table(spark.range(5), out)
    assert spark.read.parquet(out).count() == 3


def test_publish_is_atomic_and_idempotent(spark, out):
    def write_then_fail(path):
        spark.range(9).write.parquet(path)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        storage.publish(spark, f"{out}/batch=0", write_then_fail)
    storage.publish(spark, f"{out}/batch=0", spark.range(3).write.parquet)
    storage.publish(spark, f"{out}/batch=0", write_then_fail)
    assert spark.read.parquet(out).count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    assert storage.new_temp_path(configured_spark, "x").startswith(
        "hdfs://cluster/shared/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_with_limit_raises_instead_of_truncating(spark):
    assert len(collect_with_limit(spark.range(3), 3, "The table")) == 3
    with pytest.raises(ValueError, match="more than 3"):
        collect_with_limit(spark.range(4), 3, "The table")

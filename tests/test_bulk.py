"""Tests that requests and responses too large for one task produce the same output as regular ones."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskward.operators import requests
from riskward.operators.responses import build_export_responses, write_export_parts
from riskward.plans import scoring
from tests.support import inputs_with, collect_dicts, table, collect_sorted_tuples


def concat_part_files(folder: Path) -> str:
    return "".join(path.read_text() for path in sorted(folder.glob("part-*"))).replace(
        "\n", ""
    )


def test_concatenated_part_files_match_response_document(spark, out):
    explained_df = (
        spark.range(-100_000, 100_001)
        .repartition(5)
        .selectExpr(
            *(
                "id * 7 AS row_id",
                "bigint(id % 1000 = 0) AS export_id",
                "'aki' AS model_name",
                "string(id) AS mrn",
            ),
            *(
                "if(id % 3 = 0, NULL, id / 7) AS score",
                "if(id % 3 = 0, NULL, array(id / 9, 1D)) AS points",
            ),
        )
    )
    write_export_parts(explained_df, "aki", ["age", 'a "b"'], out)
    for row in collect_dicts(build_export_responses(explained_df, ["age", 'a "b"'])):
        assert (
            concat_part_files(Path(out, f"export_id={row['export_id']}"))
            == row["response"]
        )
    assert len(list(Path(out, "export_id=0").glob("part-*"))) > 1


def test_only_large_exports_are_written_as_part_files(spark, out):
    expected_rows = collect_sorted_tuples(
        scoring.explained_response_documents(spark, inputs_with())
    )
    actual_rows = collect_sorted_tuples(
        scoring.explained_response_documents(spark, inputs_with(), out, max_patients=3)
    )
    assert {row[-1] is None for row in actual_rows} == {False, True}
    for (export_id, name, entities, scored, response), expected in zip(
        actual_rows, expected_rows, strict=True
    ):
        parts = concat_part_files(
            Path(out, "response_parts", f"model_name={name}", f"export_id={export_id}")
        )
        assert (
            export_id,
            name,
            entities,
            scored,
            parts if entities > 3 else response,
        ) == expected

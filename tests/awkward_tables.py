"""The smallest test dataset, extended with edge-case and malformed rows. All added rows are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from riskward.sources.schemas import (
    CASE_KINDS,
    FEED_FEATURES,
    FEED_LABS,
    REPORT_FEATURES,
)
from tests.support import STORED_TABLES, data_dir, make_request, write_table

EDGE_CASE_STRINGS = [
    None,
    "",
    "  ",
    "nan",
    " NaN ",
    "-1",
    "-1.0",
    " -1 ",
    "-10e-1",
    "0",
    "1",
    "2",
    "2.0",
    " 0",
    "-0",
    "+3",
    ".5",
    "5.",
    "1.4e2",
    "1e999",
    "inf",
    "-Infinity",
    "1d",
    "0x10",
    "4,1",
    "<4",
    "7/10",
    "1.2.3",
    "12\n",
    "\t3",
    "３",
    "-2.7",
    "0.5",
    "4.9",
    "888",
    "999",
    "10",
    "20",
    "E",
    "NONE",
    " NONE ",
    "none",
    "it's",
    'a "b", c',
    "é",
]
EDGE_CASES_BY_COLUMN = {
    "an_start": ["-5000.5", "5795989850.9", "86399.99", "-86400"],
    "service": ["250  NONE", "5 none", "40 NONE NONE", " 40", "110", "420"],
    "dispo": [
        "ICU  NONE",
        "ICU NONE",
        "OBS. UNIT",
        "obsx unit",
        "Other",
        "23 hour floor",
        "ER",
    ],
    "orientation": [
        "ORIENTED X 3",
        "oriented x4",
        "ORIENTED\nx9",
        "Oriented to TIME, oriented to place x1",
    ],
    "dyspnea": ["Not daily", "never daily", "THROUGHOUT the day or less"],
    "dentition": ["POOR", "Poor dentition", "dentures, LOOSE"],
    "cancer_details": [
        "Metastatic",
        "skin cancer only; s/p CHEMO",
        "metastatic cancer in remission",
    ],
    "resp_support": [" STRIP", "NASAL CANNULA STRIP", "MASK"],
    "event_text": [
        "745: Anesthesia Start",
        "12: Anesthesia Start 0800: Anesthesia Start",
        "0745: anesthesia start",
    ],
    "procedure_text": [
        "LEFTRIGHT hoursintraop c5t1l2 fusion",
        "room 12abc room  7 ROOM3 momaroom9left",
        "ab none nonetheless",
        "none graft",
        "UNOS ab123 abcd1234 abcde123",
        "İLEO Ünit 😀 repair",
        "-1.0e0",
        "Dr. Example posts post op",
        "knee " * 3000,
        "c5 12\r\nl4-l5",
        "x",
    ],
    **dict.fromkeys(
        FEED_LABS,
        [
            "O Positive STRIP",
            "AB NEGATIVE",
            "urine negative",
            "Positive test",
            "Cancelled",
            "not cancelled",
            ">1000",
            "< 0 - 4",
            "TRACE",
            "trace ",
            "ROSÉ",
            "NonReactive",
            "2+",
            " STRIP",
            "<>",
        ],
    ),
}
EDGE_CASE_DATES = [
    None,
    "",
    "2/30/2024",
    "2/29/2024",
    "11/3/2024",
    "011/3/2024",
    "11/03/24",
    " 9/1/2024",
    "13/1/2024",
    "né/a b",
]


def format_instant(wall_clock: str, suffix: str) -> str:
    return f"{int((datetime.fromisoformat(wall_clock) - datetime(1841, 1, 1)).total_seconds())}{suffix}"


EDGE_CASE_INSTANTS = [
    None,
    "",
    "CDT",
    "12345678901 UTC",
    " 5795991192 CDT",
    *(
        format_instant("2024-11-03 01:30", suffix)
        for suffix in ("[1] CDT", " CST", "UTC", " XCDT", " CDT ", " CDT\n", " cdt")
    ),
    format_instant("2024-03-10 02:30", " CDT"),
    format_instant("2024-11-03 02:00", " CDT\rqueue 1 UTC"),
    format_instant("2024-09-02 04:59:59", " UTC"),
    format_instant("2024-09-02 05:00", "\nlater UTC"),
]

_VALID_REQUEST = make_request(
    ["1", "2"], age_years=["50", "61"], procedure_text=["left Crohn's resection", None]
)
EDGE_CASE_MESSAGES = [
    None,
    "",
    "[]",
    "'text'",
    "17",
    "{}",
    "{'Data': []}",
    "{'Data': {'EntityId': {}}}",
    "{'Data': {'EntityId': 'x'}}",
    "{'data': {'EntityId': [['1', 'CSN']]}}",
    _VALID_REQUEST,
    f" {_VALID_REQUEST}\n",
    _VALID_REQUEST + " x",
    _VALID_REQUEST + _VALID_REQUEST,
    _VALID_REQUEST + "}",
    _VALID_REQUEST[:-1],
    f"[{_VALID_REQUEST}]",
    f"{{'modelInput': {_VALID_REQUEST}}}",
    "{'modelInput': null, " + _VALID_REQUEST[1:],
    make_request(["1"]),
    make_request(["1", "2"], pulse=["70"]),
    make_request(["1"], pulse=[], mental_status=[[]], dementia_cog=["[]"]),
    make_request(
        ["1"],
        **{
            "Age Years": ["x"],
            "Pulse": ["-1"],
            "sao2": ["90"],
            "event_text": ["a"],
            "New Key": ["nan"],
        },
    ),
    make_request(
        ["1"], Pulse=["99"], pulse=["55"], service=["250  NONE"], an_start=["-30.5"]
    ),
    make_request(["1"], dentition=["patients' teeth"]),
    make_request(["1"], procedure_text=["rock'n'roll\r\nhip, é"]),
    make_request([str(n) for n in range(300)], age_years=[str(n) for n in range(300)]),
    json.dumps({"Data": {"asa": ["4"], "EntityId": [{"Type": "CSN", "ID": "9"}]}}),
]


def _make_result_json(values: list, score_name: str = "ICU") -> str:
    return json.dumps(
        {"Outputs": {"Classification1": {"Scores": {score_name: {"Values": values}}}}}
    )


def _generate_edge_case_rows(base_tables: dict[str, list[dict]]) -> dict[str, list]:
    choice = random.Random(7).choice
    timestamps = [
        None,
        *(
            datetime(2024, 11, 3, 4, tzinfo=UTC) + timedelta(hours=hour)
            for hour in range(4)
        ),
    ]
    doubles = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 1.0, 1.0, 2.5, 80.0]
    labels = [None, math.nan, math.inf, 0.0, 0.0, 1.0, 2.0]
    cells = [
        None,
        "no braces",
        "}{",
        "a\n{{1}}",
        'x "y", z\r\n{2}\n',
        *(f"shown\n{{{text}}}" for text in EDGE_CASE_STRINGS[1:]),
    ]
    valid_row_id = 900_000 + EDGE_CASE_MESSAGES.index(_VALID_REQUEST)
    cases = [
        {"caseid": choice([None, n, n, n])}
        | {
            name: choice(EDGE_CASE_STRINGS if kind == "categorical" else doubles)
            for name, kind in CASE_KINDS.items()
        }
        for n in range(60)
    ]
    score_rows = [
        (
            n,
            *(choice(EDGE_CASE_INSTANTS) for _ in range(3)),
            *(choice(EDGE_CASE_DATES) for _ in range(3)),
            choice(["12.25", "0.35", *EDGE_CASE_STRINGS[:24]]),
        )
        for n in range(300)
    ]
    return {
        "live_feed": [
            {
                "feed_id": 900_000 + n,
                "csn": choice([None, 1, 1, 2]),
                "sent_at": choice(timestamps),
                "record_date": choice(EDGE_CASE_DATES),
            }
            | {
                name: choice(
                    choice(
                        [
                            EDGE_CASE_STRINGS,
                            EDGE_CASES_BY_COLUMN.get(name, EDGE_CASE_STRINGS),
                        ]
                    )
                )
                for name in FEED_FEATURES
            }
            for n in range(400)
        ],
        "payload_log": [
            (
                900_000 + n,
                choice([1, 2, n, n]),
                message,
                choice(EDGE_CASE_INSTANTS),
                choice(EDGE_CASE_DATES),
            )
            for n, message in enumerate(EDGE_CASE_MESSAGES * 2)
        ],
        "replay_files": [
            (f"a/row_{valid_row_id}", _make_result_json(["1.25", "nan", None, "3"])),
            (f"b2/row_000{valid_row_id}", _make_result_json(["99", 7.5])),
            (f"c/row_{valid_row_id}", _make_result_json(["5"]) + " trailing"),
            (f"d/row_{valid_row_id}", _make_result_json(["5"], "icu")),
            (f"e/row_{valid_row_id}\n", _make_result_json(["5"])),
            ("row_" + "1" * 19, _make_result_json(["5"])),
            ("row_77777777", _make_result_json([])),
            ("row_77777778", _make_result_json(["5"]).replace('"', "'")),
        ],
        "score_log": score_rows + score_rows[:20],
        "report_cells": [
            {"row_id": 900_000 + n, "export_id": choice([1, 1, 2, 100 + n])}
            | {name: choice(cells) for name in ("mrn", *REPORT_FEATURES)}
            for n in range(100)
        ],
        "preop_cases": cases + cases[:10] + base_tables["preop_cases"][:1] * 50,
        "case_outcomes": [
            (choice([None, *range(70)]), choice(labels), choice(labels))
            for _ in range(200)
        ],
        "service_map": [
            (None, "second unlisted", "bone_joint"),
            ("1", "no case has this type", "unused"),
        ],
    }


def write(out_dir: Path) -> None:
    base_tables = {
        name: pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet").to_pylist()
        for name in STORED_TABLES
    }
    edge_case_rows = _generate_edge_case_rows(base_tables)
    for name, rows in base_tables.items():
        write_table(
            out_dir / f"{name}.parquet", name, [*rows, *edge_case_rows.get(name, [])]
        )

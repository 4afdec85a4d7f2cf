"""Test row-level expressions against hand-computed expected values."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime

import pytest

from riskward.functions import documents, risk, sql, text, times, values
from riskward.plans import procedures, procedures_sql
from tests.awkward_tables import format_instant
from tests.support import (
    assert_tables_equal,
    evaluate_expression,
    inputs_with,
    run_sql,
    write_table,
)


def assert_evaluates_to(spark, expression, cases, value_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, value_type)))
        == cases
    )


def test_literals_and_column_names_escape_special_characters(spark):
    special_chars = 'it\'s a \\ "path" `x` ${spark.app.name} 100% _\n é'
    df = spark.range(1).selectExpr(
        f"{sql.literal(special_chars)} AS {sql.column('a.b `c`')}", sql.literal(1e-7)
    )
    assert df.columns[0] == "a.b `c`"
    assert tuple(df.first()) == (special_chars, 1e-7)


def test_recode_supports_swapping_codes_and_mapping_to_null(spark):
    assert_evaluates_to(
        spark,
        sql.recode("x", {1: 2, 2: 1, (8, 9): None}, "x"),
        {1: 2, 2: 1, 9: None, 5: 5, None: None},
        "int",
    )


def test_lookup_falls_back_to_default(spark):
    assert_evaluates_to(
        spark, sql.lookup("x", {("a", "b"): 1}, "0"), {"b": 1, "c": 0, None: 0}
    )
    assert_evaluates_to(spark, sql.lookup("x", {}, "0"), {"b": 0})


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        " 72 ": 72.0,
        ".85": 0.85,
        "1.4e2": 140.0,
        "5.": 5.0,
        "+3": 3.0,
        "-1": -1.0,
        "0": 0.0,
        "1": 1.0,
    }
    invalid = [
        None,
        "",
        "nan",
        "inf",
        "1e999",
        "<4",
        "4,1",
        "1d",
        "0x1p3",
        "12\n",
        "\t3",
        ".",
        "1e",
    ]
    assert_evaluates_to(spark, values.parse_number("x"), valid | dict.fromkeys(invalid))


def test_is_missing_detects_null_blank_nan_and_sentinel(spark):
    missing = [None, "", "   ", "nan", " NaN ", "-1", "-1.0", " -10e-1 "]
    present = ["0", "-1x", "nano", "\t"]
    assert_evaluates_to(
        spark,
        values.is_missing("x"),
        dict.fromkeys(missing, True) | dict.fromkeys(present, False),
    )


def test_strip_non_numeric_maps_sentinel_to_null(spark):
    assert_evaluates_to(
        spark,
        values.strip_non_numeric("x"),
        {"-1": None, "7/10": "710", "asleep": "", "-2.5": "2.5"},
    )


def test_format_as_float_appends_decimal_to_integers(spark):
    assert_evaluates_to(
        spark,
        values.format_as_float("x"),
        {"3": "3.0", "-12": "-12.0", "3.5": "3.5", "A": "A", None: None},
    )


def test_parse_date_rejects_invalid_dates(spark):
    valid = {"9/1/2024": date(2024, 9, 1), "02/29/2024": date(2024, 2, 29)}
    assert_evaluates_to(
        spark,
        times.parse_date("x"),
        valid
        | dict.fromkeys(
            ["2/29/2023", "1/1/24", "1/1/0000", "1/1/2024\n", "2024-01-01"]
        ),
    )


def test_parse_timestamp_handles_dst_transitions(spark):
    cases = {
        format_instant("2024-09-01 12:00", "[clock 2] CDT\rqueue 1 UTC"): datetime(
            2024, 9, 1, 17, tzinfo=UTC
        ),
        format_instant("2024-11-03 01:30", " CDT"): datetime(
            2024, 11, 3, 6, 30, tzinfo=UTC
        ),
        format_instant("2024-11-03 01:30", " CST"): datetime(
            2024, 11, 3, 7, 30, tzinfo=UTC
        ),
        format_instant("2024-03-10 02:30", " CDT"): datetime(
            2024, 3, 10, 8, 30, tzinfo=UTC
        ),
        format_instant("2024-09-01 12:00", "UTC"): datetime(2024, 9, 1, 12, tzinfo=UTC),
        format_instant("2024-09-01 12:00", " ACDT"): None,
        format_instant("2024-09-01 12:00", "0 UTC"): None,
    }
    assert_evaluates_to(spark, times.parse_timestamp("x"), cases)


def test_local_time_uses_hospital_time_zone(spark):
    timestamp = datetime(2024, 9, 2, 4, 59, 30, tzinfo=UTC)
    assert_evaluates_to(
        spark,
        times.to_local_time("x"),
        {timestamp: datetime(2024, 9, 1, 23, 59, 30)},
        "timestamp",
    )
    assert_evaluates_to(
        spark,
        times.truncate_to_utc_hour("x"),
        {timestamp: datetime(2024, 9, 2, 4, tzinfo=UTC)},
        "timestamp",
    )


def test_extract_event_minutes(spark):
    cases = {
        "0700: In Room\n0745: Anesthesia Start": 465.0,
        "745: Anesthesia Start": 4445.0,
    }
    assert_evaluates_to(
        spark,
        times.extract_event_minutes("x"),
        cases | dict.fromkeys(["12: Anesthesia Start", "0745: Incision", None]),
    )


def test_raw_value_spans_from_first_to_last_brace(spark):
    assert_evaluates_to(
        spark,
        text.raw_value("x"),
        {"98%\n{98}": "98", "a{b{c}\nd}e": "b{c}\nd", "{}": "", "}{": None, None: None},
    )


def test_case_folding_is_ascii_only(spark):
    assert_evaluates_to(
        spark,
        text.contains_any(text.fold_case("x"), ["skin"]),
        {"SKIN": True, "sKin": False},
    )


def test_lab_result_normalization(spark):
    cases = {
        "Not Detected": "0",
        "Cancelled": None,
        "Test POSITIVE": "1",
        "O Positive": "o positive",
        ">75": "75",
    }
    assert_evaluates_to(spark, text.lab_finding(text.lab_wording("x")), cases)


def test_procedure_cleaning(spark):
    cases = {
        "LEFT C5-C6 fusion, Room 12 (2 hours)": "cervical spine cervical spine fusion",
        "nan": "",
        None: "",
    }
    assert_evaluates_to(
        spark,
        text.clean_procedure("x"),
        cases | {"Hip with Dr. Example": "hip with example"},
    )
    assert_evaluates_to(
        spark,
        text.clean_procedure("x", drop_doctor_names=True),
        {"Hip with Dr. Example": "hip with"},
    )


def test_fused_cleaning_matches_sequential_rules_on_random_text(spark, tmp_path):
    tokens = (
        "unos ab abc a moma room left right post hours intra none c t l 1 23 456 knee - é".split()
        + [" "] * 8
    )
    rng = random.Random(3)
    random_texts = (
        "".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(20_000)
    )
    rows = [
        {"feed_id": i, "procedure_text": procedure_text}
        for i, procedure_text in enumerate(random_texts)
    ]
    inputs = inputs_with(
        live_feed=write_table(tmp_path / "feed.parquet", "live_feed", rows)
    )
    assert_tables_equal(
        procedures.procedure_text_clean(spark, inputs),
        run_sql(procedures_sql.PROCEDURE_TEXT_CLEAN, inputs),
    )


def test_normalize_quotes_preserves_apostrophes_in_words_and_is_idempotent(spark):
    cases = {
        "{'a': 'Crohn's'}": '{"a": "Crohn\'s"}',
        "é'a": 'é"a',
        "a''b": 'a""b',
        "a'b'c": "a'b'c",
        None: None,
    }
    assert_evaluates_to(spark, documents.normalize_quotes("x"), cases)
    assert_evaluates_to(
        spark, documents.normalize_quotes(documents.normalize_quotes("x")), cases
    )


def test_is_valid_json_requires_single_complete_value(spark):
    malformed = [
        None,
        "",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}{}',
        "{'a': 1}",
        '{"a": NaN}',
        '{}, "b": 2',
    ]
    cases = dict.fromkeys([' {"a": 1}\n', "[]", "3"], True) | dict.fromkeys(
        malformed, False
    )
    assert_evaluates_to(
        spark, documents.is_valid_json(documents.parse_document("x")), cases
    )


def test_percent_and_log_odds_are_inverse(spark):
    assert evaluate_expression(
        spark, risk.log_odds(risk.percent("x")), [-3.0, 0.0, 2.5], "double"
    ) == pytest.approx([-3, 0, 2.5])
    assert evaluate_expression(
        spark, risk.points("x", "x"), [math.log(3)], "double"
    ) == pytest.approx([25.0])

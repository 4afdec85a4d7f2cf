"""Test every code and phrase in the coding profiles against hand-computed values, without the reference SQL."""

from __future__ import annotations

import pytest

from riskward.plans import recodes
from tests.support import inputs_with, collect_dicts, table

MISSING_VALUES = (None, "", "  ", " NaN ", "-1", "-1.0")


def assert_recodes(
    spark, job, expectations, table_name="live_feed", format_value=lambda value: value
):
    """Check ``job`` against ``expectations``, given as ``{"input_cols -> output_col": {expected: [inputs]}}``."""
    key_col = "feed_id" if table_name == "live_feed" else "row_id"
    cases = []
    for rule, inputs_by_expected in expectations.items():
        input_cols, output_col = (side.split() for side in rule.split("->"))
        for expected, inputs in inputs_by_expected.items():
            for raw in inputs:
                values = dict(
                    zip(
                        input_cols,
                        map(format_value, raw if isinstance(raw, tuple) else [raw]),
                        strict=True,
                    )
                )
                cases.append((values, output_col[0], expected))
    input_df = table(
        spark,
        table_name,
        [{key_col: idx, **values} for idx, (values, _, _) in enumerate(cases)],
    )
    actual = {
        row[key_col]: row
        for row in collect_dicts(job(spark, inputs_with(**{table_name: input_df})))
    }
    for idx, (values, output_col, expected) in enumerate(cases):
        assert actual[idx][output_col] == pytest.approx(
            expected
        ), f"{output_col} of {values}"


def test_recode_measurements(spark):
    expectations = {
        "age_years -> age_years": {
            72: [" 72 "],
            140: ["1.4e2"],
            0.85: [".85"],
            None: [*MISSING_VALUES, "<4", "4,1", "inf"],
        },
        "weight_oz -> weight_kg": {100: ["3520"], None: MISSING_VALUES},
        "trop_i -> troponin": {
            0.04: ["40"],
            0: ["0"],
            -2: ["-2"],
            None: MISSING_VALUES,
        },
        "an_start -> time_of_day": {
            1.5: ["86490"],
            1439: ["-60"],
            None: MISSING_VALUES,
        },
        "pain_score -> pain": {
            710: ["7/10"],
            3.5: ["about 3.5"],
            None: [*MISSING_VALUES, "asleep", "1.2.3"],
        },
        "asa -> case_year": {2021: [None]},
        "asa -> hcg_level": {0: [None]},
        "asa -> preop_vent": {0: [None]},
    }
    assert_recodes(spark, recodes.recode_measurements, expectations)


def test_recode_codes(spark):
    expectations = {
        "sex_id -> sex": {1: ["2", "2.0"], 0: ["1", "3", "F", None]},
        "race -> race_group": {0: ["1"], 1: ["2"], -1: ["19", " 1", "2.0", None]},
        "ethnicity -> ethnicity_group": {1: ["8"], 0: ["9"], -1: ["12", "8 ", None]},
        "gait -> gait_level": {
            1: ["0"],
            2: ["10", "10.0"],
            3: ["20"],
            None: ["15", None],
        },
        "diastolic -> diastolic_grade": {
            0: ["0"],
            1: ["1", "888", "999"],
            2: ["2"],
            3: ["3.0"],
            None: ["4", "-1"],
        },
        "dispo -> planned_dispo": {
            0: ["OUTPATIENT", "ER"],
            1: ["23 HOUR ADMIT", "FLOOR", "FLOOR  NONE  NONE"],
            2: ["OBS. UNIT"],
            3: ["ICU", "  NONEICU"],
            None: ["icu", "ICU NONE", None],
        },
        "anesthesia_type -> planned_anesthesia": {
            1: ["1", "2"],
            0: ["0", "3", "4", "1.0", None],
        },
        "anesthesia_type -> has_block": {
            1: "4 5 6 8 9 10 11 12".split(),
            0: ["1", "2", "3", "7", "13", None],
        },
    }
    assert_recodes(spark, recodes.recode_codes, expectations)


def test_recode_service_group(spark):
    groups = {
        1: "5 120 400",
        2: "40",
        3: "55",
        4: "10 50 100 187 360 440 450",
        5: "165",
        6: "185",
        7: "666",
        8: "200",
        10: "230",
        11: "250 480",
        12: "255",
        13: "190 340",
        14: "390",
        15: "410",
        16: "420",
    }
    codes_by_group = {group: codes.split() for group, codes in groups.items()}
    unmapped_codes = set(map(str, range(700))).difference(*codes_by_group.values())
    expectations = {
        "service -> service_group": codes_by_group
        | {0: [*unmapped_codes, " 40", "40.0", None], 2: ["40", "40   none"]},
        "service -> service_code": {
            "40": ["40 NONE", "40  None none"],
            "40NONE ": ["40NONE "],
            None: [None],
        },
    }
    assert_recodes(spark, recodes.recode_service_group, expectations)


def test_recode_screenings(spark):
    flag_cases = {
        0: ["0", "0.0"],
        1: ["1", "-2", "0.5"],
        None: [*MISSING_VALUES, "yes"],
    }
    expectations = {
        "cam -> delirium": {
            1: ["1", "3"],
            0: ["0.5", "-2"],
            None: [*MISSING_VALUES, "0", "x"],
        },
        **{
            f"{name} -> {name}_flag": flag_cases
            for name in ("ad8", "ambulatory", "fall")
        },
        "mental_status -> mental_flag": {
            0: ["0"],
            1: ["0.0", "confused"],
            None: MISSING_VALUES,
        },
        "dementia_cog -> dementia_flag": {0: [*MISSING_VALUES, "0"], 1: ["0.0", "1"]},
        "mews_loc -> alert": {1: ["0", "0.0"], 0: [*MISSING_VALUES, "2"]},
        "active_infection -> infection": {
            0: ["NONE", "  NONE "],
            1: [*MISSING_VALUES, "none", "MRSA"],
        },
    }
    assert_recodes(spark, recodes.recode_screenings, expectations)


def test_recode_assessment_text(spark):
    stems = {
        "anxiety": "ANXIETY",
        "bipolar": "bipol",
        "depression": "Depr",
        "schizophrenia": "schiz",
    }
    expectations = {
        "cancer_details -> cancer_status": {
            4: ["Metastatic Cancer", "skin cancer only, metastatic cancer"],
            3: ["current cancer", "in remission; current cancer"],
            2: ["in remission", "S/P radiation", "s/p chemo"],
            1: ["skin cancer only"],
            0: [
                "metastatic",
                "metastatic  cancer",
                "current",
                "remission",
                "radiation",
                "chemo",
                "skin cancer",
                None,
            ],
        },
        "orientation -> orientation_score": {
            4: ["X4", "x1 x4", "person place time situation x2"],
            3: ["x3 person"],
            2: ["x2", "x1 time, place"],
            1: ["x1", "person", "place", "sometimes", "situation"],
            0: ["x 4", "x5", None],
        },
        "dyspnea -> dyspnea_freq": {
            0: ["never daily", "often", None],
            1: ["or less", "daily or less"],
            2: ["not dail", "NOT DAILY"],
            3: ["daily", "throughout, daily"],
            4: ["throughout"],
        },
        "dentition -> poor_dentition": {
            2: ["loose", "Poor", "missing", "chipped", "dentures loose"],
            1: ["edentulous", "partials", "dentures"],
            0: ["partial", "denture", None],
        },
        **{
            f"mental_hx -> {name}": {1: [stem, f"a{stem}x"], 0: [stem[:-1], None]}
            for name, stem in stems.items()
        },
    }
    assert_recodes(spark, recodes.recode_assessment_text, expectations)


def test_recode_combined_flags(spark):
    and_cases = {1: [("1", "2")], 0: [("1", "0"), ("0", "1"), ("1", None), ("-1", "1")]}
    expectations = {
        "dvt pe -> dvt_pe": {
            1: [("1", "0"), ("0", "1")],
            0: [("0", "0"), ("1", None), ("2", "-1")],
        },
        "coombs_lab coombs_sde -> coombs": {
            1: [("weakly POSITIVE", None), (None, "1")],
            0: [("pos", "1.0")],
        },
        "emergency_b emergent -> emergency": {
            1: [("1", None), (None, "E")],
            0: [("0", "e"), (None, None)],
        },
        "chf no_chf -> heart_failure": and_cases,
        "dialysis past_dialysis -> on_dialysis": and_cases,
        "resp_support -> on_o2": {
            1: ["BIPAP", "STRIP"],
            0: [*MISSING_VALUES, "NASAL CANNULA STRIP", " STRIP"],
        },
        "ono2 ono2_sde -> on_o2": {
            1: [("1", "0"), ("0", "0.0")],
            0: [("0", "0"), ("x", "nan")],
        },
        "tobacco_status tobacco_sde -> tobacco_use": {
            0: [("2", "0"), ("3", "0.9"), (None, None), ("x", "-3")],
            1: [("4", None), ("4.9", "0")],
            2: [("1", None), ("4", "1.5")],
            4: [("1", "2")],
        },
    }
    assert_recodes(spark, recodes.recode_combined_flags, expectations)


def test_offline_recode(spark):
    orientation_phrases = [
        f"Oriented to {axis}" for axis in ("time", "person", "place", "situation")
    ]
    expectations = {
        "cancer_details -> cancer_status": {
            4: ["METASTATIC", "current cancer, metastatic"],
            3: ["current cancer"],
            2: ["in remission", "radiation", "chemo"],
            1: ["skin cancer only"],
            0: ["cancer", None],
        },
        "dentition -> poor_dentition": {
            2: ["loose", "chipped", "poor dentition", "missing"],
            1: ["edentulous", "partials", "dentures"],
            0: ["poor", None],
        },
        "dyspnea -> dyspnea_freq": {
            4: ["throughout", "daily throughout"],
            3: ["daily", "not daily", "never daily"],
            2: ["not dail"],
            1: ["or less"],
            0: ["never", None],
        },
        "orientation -> orientation_numeric": {
            7: ["ORIENTED x7"],
            4: [", ".join(orientation_phrases) + " ORIENTED X 2"],
            3: ["ORIENTED X  3 ORIENTED x4"],
            1: orientation_phrases,
            0: ["oriented x3", "time", None],
        },
        "dispo -> planned_dispo": {
            0: ["Outpatient", "floor or outpatient"],
            1: ["23 hour", "outpatient 23 HOUR", "floor", "ER", "other"],
            2: ["OBS. UNIT", "obs- unit, icu"],
            3: ["icu", "transfer to ICU"],
            None: ["home", None],
        },
        "active_infection -> active_infection": {
            0: [" NONE "],
            1: ["none", "MRSA"],
            None: MISSING_VALUES,
        },
        "diastolic -> diastolic_function": {
            1: ["888", "999", "1.9"],
            7: ["7"],
            None: [*MISSING_VALUES, "x"],
        },
        "cam -> preop_del": {
            1: ["1", "2"],
            0: ["0.5"],
            None: [*MISSING_VALUES, "0", "x"],
        },
    }
    assert_recodes(spark, recodes.offline_recode, expectations)


def test_report_recode(spark):
    def split_codes(mapping):
        return {expected: codes.split() for expected, codes in mapping.items()}

    lvef_codes = {
        0.08: "1",
        0.15: "2",
        0.25: "3",
        0.35: "4",
        0.45: "5",
        0.55: "6",
        0.65: "7",
        0.7: "8",
        0.6: "101",
        0.4: "102",
        0.33: "103",
        0.2: "104",
        9: "9",
        None: "999 -1",
    }
    service_codes = {
        "10": "10 20 60 80 170 395",
        "40": "30",
        "250": "70 350 480",
        "255": "90 160 180",
        "200": "140",
        "340": "150",
        "666": "190 490",
        "NA": "130 280 nan",
        "55": "55",
    }
    anesthesia_codes = {
        "1": "1 2 5 12",
        "2": "4 9 10 11",
        "4": "7",
        "3": "3",
        "Other": "6 8 999 -1",
    }
    expectations = {
        "anesthesia_type -> excluded": split_codes({True: "0", False: "0.0 1 nan"}),
        "anesthesia_type -> anesthesia_type": split_codes(anesthesia_codes),
        "service -> service": split_codes(service_codes),
        "sex -> sex": split_codes({0: "1", 1: "2", 3: "4", None: "3 F"}),
        "lvef -> lvef": split_codes(lvef_codes),
        "diastolic -> diastolic": split_codes({2: "2 888", 1: "1", None: "999"}),
        "mets -> mets": split_codes(
            {4: "1", 3: "2", 2: "3", 1: "4", 5: "888 889 5", None: "999"}
        ),
    }
    assert_recodes(
        spark,
        recodes.report_recode,
        expectations,
        "report_cells",
        lambda raw: f"shown\n{{{raw}}}",
    )

"""Tests for secret scanning and redaction. All keys, tokens and passwords in this file are fake."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from riskward.llm.secret_scan import ENTROPY_RULES, SecretScanner, max_window_entropy
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus_df, uses_python_udf
from tests.support import make_df, collect_dicts, collect_sorted_tuples

RANDOM_TOKEN = "q7Lw2ZxVb9TfKm4RsYc8NhJd"


def scan_spans(spark, texts, scanner=SecretScanner()):
    rows = sorted(
        collect_dicts(scanner.scan(make_corpus_df(spark, enumerate(texts)))),
        key=lambda row: row["doc_id"],
    )
    return [[tuple(span.values()) for span in row["spans"]] for row in rows]


def brute_force_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_brute_force(spark):
    fragments = [
        *(
            "token",
            "PassWord",
            "passwd",
            "ſecret",
            "secret",
            "api_key",
            "APIKEY",
            "toKen",
            "=",
            "=",
            ": ",
            " ",
        ),
        *(
            '"',
            "'",
            "\n",
            "😀",
            "AKIA",
            "ABCD1234",
            "AKIA0123456789ABCDE",
            "0a1b2c3d4e5f",
            "abc",
            "x",
        ),
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)] + [
        "token=token: abcdefgh",
        *EDGE_CASE_TEXTS,
    ]
    expected = [brute_force_pattern_spans(text or "") for text in texts]
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert scan_spans(spark, texts, SecretScanner(classes=())) == expected


@pytest.mark.parametrize("characters", ENTROPY_RULES, ids=lambda rule: rule.kind)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng, width = random.Random(1), characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[:size], k=width + size - 1))
        for size in range(1, 66)
    ]
    entropy_df = make_df(spark, "text string", zip(texts)).select(
        "text", max_window_entropy(col("text"), characters)
    )
    for text, max_entropy in collect_sorted_tuples(entropy_df):
        windows = (
            text[start : start + width] for start in range(len(text) - width + 1)
        )
        assert max_entropy == pytest.approx(max(map(entropy, windows)), abs=1e-9)


def test_entropy_detects_unknown_formats_and_allow_list_suppresses_false_positives(
    spark,
):
    secrets = [f"é {RANDOM_TOKEN}.", "A" * 500 + RANDOM_TOKEN, "9F3A7C21E8B04D6A5F1C"]
    # The last secret uses all 16 hex digits, so its entropy of 3.92 bits triggers both rules.
    both_rule_spans = [("hex_entropy", 0, 20), ("base64_entropy", 0, 20)]
    assert scan_spans(spark, secrets) == [
        [("base64_entropy", 2, 26)],
        [("base64_entropy", 0, 524)],
        both_rule_spans,
    ]
    false_positives = [
        "quickBrownFoxJumpsOverLazyDog",
        f"sha256-{RANDOM_TOKEN}",
        f"{RANDOM_TOKEN}EXAMPLE",
        "9081726354" * 2,
    ]
    assert not any(scan_spans(spark, false_positives))
    assert all(scan_spans(spark, false_positives, SecretScanner(allow_list=())))
    assert scan_spans(spark, ["token=example"]) == [[("assign", 0, 13)]]


def test_assignment_span_includes_key_but_only_value_is_redacted(spark):
    text = f'😀 Token: "{"0f3a9c" * 4}" secret=short'
    assert scan_spans(spark, [text], SecretScanner(classes=())) == [
        [("assign", 2, 34), ("hex", 10, 34)]
    ]
    redacted_df = SecretScanner().redact(make_corpus_df(spark, [(1, text)]), "#")
    assert collect_sorted_tuples(redacted_df.select("text")) == [
        ('😀 Token: "#" secret=short',)
    ]


def test_placeholder_suppresses_only_its_own_path_segment(spark):
    assert scan_spans(spark, [f"host/example/hooks/{RANDOM_TOKEN}"]) == [
        [("base64_entropy", 0, 43)]
    ]


@pytest.mark.parametrize(
    "alphabet",
    [ENTROPY_RULES[1].alphabet[:64], "0123456789ABCDEF"],
    ids=["base64", "hex"],
)
def test_recall_on_minimum_length_tokens_is_at_least_90_percent(spark, alphabet):
    rng = random.Random(2)
    assert (
        sum(
            map(
                bool,
                scan_spans(
                    spark, ["".join(rng.choices(alphabet, k=20)) for _ in range(1000)]
                ),
            )
        )
        >= 900
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    many_secrets = "é token=abcdef " * 20_000
    overlapping = f'😀 token = "{"0f3a9c" * 5}" é {RANDOM_TOKEN}'
    rows = [
        (1, overlapping, 0),
        (None, RANDOM_TOKEN, 0),
        (2, None, 7),
        (3, many_secrets, 0),
    ]
    docs = make_corpus_df(
        spark, [*rows, (4, "clean", None), (4, "clean", None)], "n_chars long"
    )
    redacted_df = SecretScanner().redact(docs, "#", "n_chars")
    assert redacted_df.dtypes == docs.dtypes and not uses_python_udf(redacted_df)
    assert [row[:3] for row in collect_sorted_tuples(redacted_df)] == [
        *[
            (None, "#", 1),
            (1, '😀 token = "#" é #', 17),
            (2, None, 7),
            (3, "é token=# " * 20_000, 200_000),
        ],
        *[(4, "clean", None), (4, "clean", None)],
    ]
    assert collect_sorted_tuples(SecretScanner().redact(docs.limit(0))) == []

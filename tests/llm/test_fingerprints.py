from __future__ import annotations

import re
import zlib
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from riskward.llm.fingerprints import (
    fingerprint,
    find_first_edit,
    dice_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_random_text,
    uses_python_udf,
)
from tests.support import make_df, collect_dicts, collect_sorted_tuples


def brute_force_root(text):
    def digest(*parts):
        return sha256(":".join(parts).encode()).hexdigest()

    def split_chunks(sentence, line):
        if len(sentence.encode()) <= (64 if sentence == line else 512):
            return [sentence]
        chunks = [""]
        for word in re.findall(r"(?s)(?:[!-~]{1,16}|.) *", sentence):
            chunks[-1] += word
            if zlib.crc32(word.encode()) % 64 < len(word.encode()):
                chunks.append("")
        return [
            chunk[offset : offset + 128]
            for chunk in chunks
            for offset in range(0, len(chunk), 128)
        ]

    sections, current_section = [], []
    for line in (text or "").split("\n"):
        sentences = re.findall(r"[^.!?]*[.!?]+ *|[^.!?]+", line)
        leaves = (
            digest("text", chunk)
            for sentence in sentences
            for chunk in split_chunks(sentence, line)
        )
        current_section.append(digest("sentences", *leaves))
        if not line or current_section[-1][0] in "01":
            sections = [*sections, digest("paragraphs", *current_section)]
            current_section = []
    return digest(
        "sections",
        *sections,
        *[digest("paragraphs", *current_section)] * bool(current_section),
    )


def test_root_hashes_match_brute_force_and_differ_for_distinct_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "\n\n",
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "a. b",
        "a.\nb",
        "x" * 10**6,
    ]
    texts += ["\n".join(map(str, range(50_000))), make_random_text(1, 900)]
    fingerprints_df = fingerprint(
        make_corpus_df(spark, [*enumerate(texts), (None, "one"), (3, "one")])
    )
    roots = collect_sorted_tuples(fingerprints_df.select("doc_id", "fingerprint"))
    assert dict(roots) == dict(enumerate(map(brute_force_root, texts))) | {
        None: brute_force_root("one")
    }
    assert (
        len(roots) == len(texts) + 2
        and len({root for _, root in roots}) == len(texts) - 1
    )
    assert not uses_python_udf(fingerprints_df)


def test_insertion_preserves_other_section_digests(spark):
    lines = [make_random_text(seed, 10) for seed in range(200)]
    docs = make_corpus_df(
        spark, enumerate(["\n".join(lines), "\n".join(["new", *lines])])
    )
    before, after = (
        {section["digest"] for section in row["tree"]["sections"]}
        for row in collect_dicts(fingerprint(docs))
    )
    assert len(before) > 10 and len(before ^ after) <= 3


def test_dice_similarity_measures_sentence_overlap(spark):
    pairs = [
        ("a. b", "a. b", 1),
        (None, "", 1),
        ("\n", "", 0),
        ("a", "b", 0),
        ("Abc. De.", "Xyzw.\nAbc. ", 5 / 9),
    ]
    df = make_df(spark, "a string, b string, expected double", pairs)
    for actual, expected in collect_sorted_tuples(
        df.select(
            dice_similarity(build_merkle_tree(col("a")), build_merkle_tree(col("b"))),
            "expected",
        )
    ):
        assert actual == pytest.approx(expected)


def test_unpunctuated_texts_remain_similar_after_insertion(spark):
    texts = [
        make_random_text(1, 400).replace(".", ""),
        "".join(chr(0x4E00 + n * n % 997) for n in range(900)),
    ]
    df = make_df(
        spark,
        "a string, b string",
        [(text, f"{text[:300]}新{text[300:]}") for text in texts],
    )
    trees = build_merkle_tree(col("a")), build_merkle_tree(col("b"))
    for similarity, start in collect_sorted_tuples(
        df.select(dice_similarity(*trees), find_first_edit(*trees))
    ):
        assert 0.8 < similarity < 1 and 100 < start <= 300


def test_find_first_edit_returns_offset_of_first_differing_node(spark):
    text = "😀 Title\n\nOne. Two. Three.\nEnd"
    pairs = [
        (text, text.replace("Two", "2"), 14),
        (text, text, None),
        (text, text + "\nmore", 29),
        (None, "new", 0),
    ]
    df = make_df(
        spark, "a string, b string, expected long", [*pairs, (text, "😀 Title\n", 9)]
    )
    results = collect_sorted_tuples(
        df.select(
            find_first_edit(build_merkle_tree(col("a")), build_merkle_tree(col("b"))),
            "expected",
        )
    )
    assert all(start == expected for start, expected in results)


def test_locate_edits_returns_code_point_offsets(spark):
    old = [
        (1, "😀 Title\n\nOne. Two. Three.\nEnd"),
        (2, "same"),
        (2, "same"),
        (3, "gone"),
        (4, "a\nb"),
        (5, None),
    ]
    new = [
        (1, "😀 Title\n\nOne. Zwei! Three.\nEnd\nMore"),
        (2, "same"),
        (4, "b\na"),
        (5, ""),
    ]
    assert collect_sorted_tuples(
        locate_edits(
            fingerprint(make_corpus_df(spark, old)),
            fingerprint(make_corpus_df(spark, new)),
        )
    ) == [
        (1, "added", 14, 20),
        (1, "added", 31, 35),
        (1, "removed", 14, 19),
        (3, "removed", 0, 4),
    ]


def test_empty_table(spark):
    fingerprints_df = fingerprint(make_corpus_df(spark, []))
    assert (
        collect_sorted_tuples(fingerprints_df)
        == collect_sorted_tuples(locate_edits(fingerprints_df, fingerprints_df))
        == []
    )

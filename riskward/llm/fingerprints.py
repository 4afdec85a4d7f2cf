"""Document fingerprints as Merkle trees of SHA-256 digests. Runs without Python on executors.

The root contains sections, a section contains paragraphs (lines), and a paragraph contains sentences, so an edit
can be located even within a long paragraph. A section ends at a blank line, or at a paragraph whose digest is in
the lowest eighth of the hash range. A sentence that is very long or spans a whole line, as in unpunctuated text, is
split further after words selected by a checksum. All boundaries are content-defined, so an insertion leaves other
branches unchanged. Text is not normalised, so two roots are equal if and only if the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    expr,
    flatten,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from riskward.llm.arrays import bind, prefix_scan, total
from riskward.llm.corpus import select_id_and_text, keep

_SENTENCE_PATTERN = r"[^.!?]*+[.!?]++\x20*+|[^.!?]++"
# Matches an ASCII word, or a single character for scripts that may not use spaces.
_WORD_PATTERN = r"(?s)(?:[!-~]{1,16}|.)\x20*"
# Caps the chunk length when the checksum selects no boundary, as in text that repeats a few words.
_CHUNK_PATTERN = r"[^\n]{1,128}"
_LONG_SENTENCE_BYTES = 512
_BYTES_PER_CHUNK = 64
_DIGEST_LENGTH = 64


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text as nested structs: ``sections``, then ``paragraphs``, then ``sentences``.

    Every node, including the root, has a ``digest``. Paragraphs have a ``start`` and sentences a ``length``, in code
    points. Null is treated as empty text, whose tree has one blank paragraph.
    """
    paragraphs = bind(split(coalesce(text, lit("")), "\n"), _build_paragraph_nodes)
    return _build_branch_node("sections", bind(paragraphs, _build_section_nodes))


def _build_branch_node(name: str, children: Column, *fields: Column) -> Column:
    """Build a parent node from its children. The digest includes ``name`` to prevent collisions between levels."""
    return bind(
        children,
        lambda nodes: struct(
            sha2(concat_ws(":", lit(name), nodes["digest"]), 256).alias("digest"),
            *fields,
            nodes.alias(name),
        ),
    )


def _build_leaf_node(sentence: Column) -> Column:
    digest = sha2(concat(lit("text:"), sentence), 256)
    return struct(digest.alias("digest"), length(sentence).alias("length"))


def _split_long_sentence(sentence: Column, line: Column) -> Column:
    def mark_boundary(word: Column) -> Column:
        is_boundary = crc32(word) % _BYTES_PER_CHUNK < octet_length(word)
        return when(is_boundary, concat(word, lit("\n"))).otherwise(word)

    lines = array_join(
        transform(regexp_extract_all(sentence, lit(_WORD_PATTERN), 0), mark_boundary),
        "",
    )
    is_long = octet_length(sentence) > when(
        sentence == line, _BYTES_PER_CHUNK
    ).otherwise(_LONG_SENTENCE_BYTES)
    return when(is_long, regexp_extract_all(lines, lit(_CHUNK_PATTERN), 0)).otherwise(
        array(sentence)
    )


def _build_paragraph_nodes(lines: Column) -> Column:
    def build_paragraph(line: Column, next_start: Column) -> Column:
        chunks = transform(
            regexp_extract_all(line, lit(_SENTENCE_PATTERN), 0),
            lambda sentence: _split_long_sentence(sentence, line),
        )
        sentences = transform(flatten(chunks), _build_leaf_node)
        return _build_branch_node(
            "sentences", sentences, (next_start - length(line) - 1).alias("start")
        )

    return zip_with(
        lines,
        prefix_scan(transform(lines, lambda line: length(line) + 1)),
        build_paragraph,
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def section_end_or_null(paragraph: Column, index: Column) -> Column:
        is_blank = size(paragraph["sentences"]) == 0
        return when(
            is_blank | (paragraph["digest"] < "2") | (index + 1 == size(paragraphs)),
            index + 1,
        )

    def build_section(ends: Column, index: Column) -> Column:
        start = coalesce(get(ends, index - 1), lit(0))
        children = transform(
            sequence(start, get(ends, index) - 1), lambda i: get(paragraphs, i)
        )
        return _build_branch_node("paragraphs", children)

    ends = array_compact(transform(paragraphs, section_end_or_null))
    return bind(
        ends,
        lambda section_ends: transform(
            section_ends, lambda _, index: build_section(section_ends, index)
        ),
    )


def dice_similarity(tree: Column, other: Column) -> Column:
    """Compute the length-weighted Dice coefficient of two trees' distinct leaves, from 0 to 1.

    Equal roots score 1. Otherwise a text without sentences scores 0. Leaf order is ignored.
    """

    def distinct_leaf_keys(root: Column) -> Column:
        sentences = flatten(flatten(root["sections"]["paragraphs"])["sentences"])
        return array_distinct(
            transform(sentences, lambda leaf: concat(leaf["digest"], leaf["length"]))
        )

    def sum_lengths(keys: Column) -> Column:
        return total(
            transform(
                keys, lambda key: substring(key, _DIGEST_LENGTH + 1, 10).cast("int")
            )
        )

    def compute_dice(key_sets: Column) -> Column:
        shared_length = sum_lengths(array_intersect(key_sets[0], key_sets[1]))
        return coalesce(
            try_divide(2 * shared_length, sum_lengths(flatten(key_sets))), lit(0.0)
        )

    return when(tree["digest"] == other["digest"], 1.0).otherwise(
        bind(array(distinct_leaf_keys(tree), distinct_leaf_keys(other)), compute_dice)
    )


def find_first_edit(tree: Column, other: Column) -> Column:
    """Return the code point offset of the first sentence where ``tree`` differs from ``other``, or null if equal.

    Only the first differing branch of each level is traversed. If ``other`` only appends to the text, the result is
    the end of the text.
    """

    def common_prefix_length(nodes: Column, other_nodes: Column) -> Column:
        is_equal = zip_with(
            nodes["digest"],
            coalesce(other_nodes["digest"], array()),
            lambda a, b: a.eqNullSafe(b),
        )
        return (array_position(array_append(is_equal, False), False) - 1).cast("int")

    def descend(pair: Column, name: str) -> Column:
        def first_differing_children(parents: Column) -> Column:
            index = least(
                common_prefix_length(parents[0][name], parents[1][name]),
                size(parents[0][name]) - 1,
            )
            return bind(
                index, lambda i: transform(parents, lambda node: get(node[name], i))
            )

        return bind(pair, first_differing_children)

    def edit_offset(paragraphs: Column) -> Column:
        sentences = paragraphs[0]["sentences"]
        return paragraphs[0]["start"] + total(
            F.slice(
                sentences["length"],
                1,
                common_prefix_length(sentences, paragraphs[1]["sentences"]),
            )
        )

    paragraphs = descend(descend(array(tree, other), "sections"), "paragraphs")
    return when(tree["digest"] != other["digest"], bind(paragraphs, edit_offset))


def fingerprint(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (root digest) and ``tree`` for every row, regardless of id. Needs no shuffle."""
    trees = select_id_and_text(docs).select(
        "doc_id", build_merkle_tree(col("text")).alias("tree")
    )
    return trees.select("doc_id", col("tree.digest").alias("fingerprint"), "tree")


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find the sentences that differ between two ``fingerprint`` results, without reading the texts.

    At each level, only nodes missing from the other version of the document are expanded. Returns ``doc_id``,
    ``change`` (``removed`` or ``added``), and the ``start`` and ``end`` offsets in the version that has the sentence.
    A document on only one side is reported as entirely removed or added. Moved or repeated content is not an edit.
    Rows with the same id count as one version, and rows with a null id never match.
    """
    nodes = _select_root_nodes(before, "removed").unionByName(
        _select_root_nodes(after, "added")
    )
    for child_field in ("sections", "paragraphs"):
        nodes = _find_unmatched_nodes(nodes).withColumn(
            "node", explode(f"node.{child_field}")
        )

    def with_end_offset(leaf: Column, end: Column) -> Column:
        return leaf.withField("end", col("node.start") + end)

    sentences = zip_with(
        "node.sentences", prefix_scan(col("node.sentences.length")), with_end_offset
    )
    edits = _find_unmatched_nodes(
        _find_unmatched_nodes(nodes).withColumn("node", explode(sentences))
    )
    start = col("node.end") - col("node.length")
    return edits.select("doc_id", "change", start.alias("start"), "node.end").distinct()


def _select_root_nodes(fingerprints: DataFrame, change: str) -> DataFrame:
    return fingerprints.select(
        "doc_id", lit(change).alias("change"), col("tree").alias("node")
    )


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    materialised = keep(nodes)
    digests = (
        materialised.select("doc_id", "change", "node.digest")
        .distinct()
        .toDF("other_id", "other_change", "digest")
    )
    join_condition = expr(
        "doc_id = other_id AND node.digest = digest AND change != other_change"
    )
    return materialised.join(digests, join_condition, "left_anti")

"""Detect and redact credentials. Runs row by row, with no shuffle and no Python on the executors.

Known secret formats are detected by regex. Unknown formats are detected by entropy: every long run of one character
class is a candidate, and it is flagged if the Shannon entropy of any sliding window over it reaches the threshold
for that class. An allow list suppresses entropy findings, but never pattern findings.
Runtime is linear in the length of the text, even for very long texts.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    exists,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    overlay,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from riskward.functions.sql import literal
from riskward.llm.arrays import bind, prefix_scan
from riskward.llm.corpus import unique_column_name, text_or_empty


@dataclass(frozen=True)
class PatternRule:
    """A regex detection rule. Capture ``group`` is the secret value; it must end the match and reach ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """A rule that flags runs of ``alphabet`` in which any ``window`` reaches ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Credential assignments, cloud access key IDs, and long lowercase hex strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERN_RULES = (
    PatternRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    PatternRule("access", r"AKIA[A-Z0-9]{16,}"),
    PatternRule("hex", r"[0-9a-f]{24,}"),
)

# Random 20-character strings have about 3.4 bits per character in hex and 4.0 in base64; 95% reach these thresholds.
ENTROPY_RULES = (
    EntropyRule("hex_entropy", string.hexdigits, window=20, min_bits=2.98),
    EntropyRule(
        "base64_entropy",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.8,
    ),
)

# Numbers, words and identifiers, constants, UUIDs, integrity digests, and path segments with a placeholder.
ALLOW_LIST = (
    r"^[0-9]+$",
    r"^(?!.*[A-Z]{2})[A-Za-z/_-]+$",
    r"^[A-Z/_-]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(256|384|512)-.*",
    r"(?i)(?<![^/])[^/]*?(example|placeholder|abcdefgh|01234567)[^/]*",
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets with pattern rules (``shapes``) and entropy rules (``classes``).

    ``allow_list`` holds Java regexes. Entropy windows that overlap an allow list match are ignored.
    """

    shapes: Sequence[PatternRule] = PATTERN_RULES
    classes: Sequence[EntropyRule] = ENTROPY_RULES
    allow_list: Sequence[str] = ALLOW_LIST

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for every row, regardless of its ID. Null or clean texts have no spans.

        Each span has ``kind``, ``start`` and ``end`` (exclusive), with offsets in code points. Spans are sorted by
        start, then by rule order. Spans of the same kind never overlap, but one secret may match several kinds.
        A pattern rule's span covers the whole match, so an assignment's span starts at the credential's name.
        """
        fields = ("kind", "start", "end")
        raw_spans = self._spans(values_only=False)
        spans = transform(
            raw_spans, lambda span: struct(*(span[name].alias(name) for name in fields))
        )
        return docs.select("doc_id", spans.alias("spans"))

    def redact(
        self,
        docs: DataFrame,
        mask: str = "[REDACTED]",
        length_column: str | None = None,
    ) -> DataFrame:
        """Replace each secret with ``mask``, keeping all rows and columns. Overlapping or adjacent spans are merged.

        Rows without secrets, including those with a null text, are unchanged. In redacted rows, ``length_column`` is
        updated if that column exists. Pattern rules mask only the value, so an assignment keeps its name.
        """
        temp_col = unique_column_name(docs, "masked")
        updates = {"text": coalesce(temp_col, "text")}
        if length_column in docs.columns:
            updates[length_column] = coalesce(length(temp_col), length_column)
        redacted = bind(
            self._spans(values_only=True),
            lambda spans: when(size(spans) > 0, _mask_spans(spans, mask)),
        )
        return docs.withColumn(temp_col, redacted).withColumns(updates).drop(temp_col)

    def _spans(self, values_only: bool) -> Column:
        pattern_findings = (
            _find_rule_matches(rule, values_only) for rule in self.shapes
        )
        by_rule = [*pattern_findings, *map(self._entropy_findings, self.classes)]
        kinds = [rule.kind for rule in (*self.shapes, *self.classes)]
        spans = [
            _findings_to_spans(findings, kind, rank)
            for rank, (findings, kind) in enumerate(zip(by_rule, kinds))
        ]
        return sort_array(flatten(array_compact(array(*spans))))

    def _entropy_findings(self, rule: EntropyRule) -> Column:
        def is_high_entropy(segment: Column) -> Column:
            meets_threshold = (
                max_window_entropy(segment, rule, stop_at=rule.min_bits)
                >= rule.min_bits
            )
            return (length(segment) >= rule.window) & meets_threshold

        def extract_secret(candidate: Column) -> Column:
            segments = split(
                candidate,
                "|".join(f"(?:{pattern})" for pattern in self.allow_list) or "(?!)",
            )
            return when(exists(segments, is_high_entropy), candidate)

        return _find_secret_matches(
            f"[{_to_regex_ranges(rule.alphabet)}]{{{rule.window},}}", extract_secret
        )


def max_window_entropy(
    candidate: Column, rule: EntropyRule, stop_at: float = math.inf
) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a string at least one window long.

    A window's entropy is log2(w) - sum(c * log2(c)) / w over its character counts c; the state tracks that sum as
    ``mass`` and its minimum as ``least``. Each step adds one character and evicts one, updating the sum for those two
    counts only. The counts are stored as the code points of a string, which makes a single count cheap to replace.
    The search stops early at the first window above ``stop_at``.
    """
    window = rule.window
    if not 0 < window < 128:
        raise ValueError("A window has from 1 to 127 characters")
    # Lookup table of the change in the sum when a count goes from n to n + 1.
    increments = expr(
        literal(
            (n + 1) * math.log2(n + 1) - n * math.log2(n or 1) for n in range(window)
        )
    )

    def make_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def update_count(
        state: Column, symbol: Column, delta: int, min_mass: Column
    ) -> Column:
        def apply_delta(old_count: Column) -> Column:
            mass = state["mass"] + delta * get(increments, old_count + min(delta, 0))
            return make_state(
                overlay(state["counts"], F.char(old_count + delta), symbol, 1),
                mass,
                min_mass,
            )

        return bind(F.ascii(substr(state["counts"], symbol, lit(1))), apply_delta)

    def compute_min_mass(symbols: Column) -> Column:
        def close_window(state: Column, pos: Column) -> Column:
            closed = update_count(
                state,
                get(symbols, pos - window + 1),
                -1,
                least(state["least"], state["mass"]),
            )
            return when(pos < window - 1, state).otherwise(closed)

        def step(state: Column, pos: Column) -> Column:
            updated = update_count(state, get(symbols, pos), 1, state["least"])
            is_done = state["least"] < (math.log2(window) - stop_at) * window
            return when(is_done, state).otherwise(
                bind(updated, lambda bound: close_window(bound, pos))
            )

        initial_state = make_state(
            lit("\0" * len(rule.alphabet)), lit(0.0), lit(math.inf)
        )
        return aggregate(sequence(lit(0), size(symbols) - 1), initial_state, step)[
            "least"
        ]

    symbols = transform(
        split(candidate, ""), lambda char: position(char, lit(rule.alphabet))
    )
    return math.log2(window) - bind(symbols, compute_min_mass) / window


def _to_regex_ranges(alphabet: str) -> str:
    """Build a character class body from ranges, which Java matches much faster than individually listed characters."""
    codes = set(map(ord, alphabet))
    range_starts = sorted(code for code in codes if code - 1 not in codes)
    range_ends = sorted(code for code in codes if code + 1 not in codes)
    return "".join(
        f"{re.escape(chr(first))}-{re.escape(chr(last))}"
        for first, last in zip(range_starts, range_ends)
    )


def _sanitize_text() -> Column:
    """Replace invalid UTF-8 bytes as regex matching does, so that offsets are computed on the same text."""
    return make_valid_utf8(text_or_empty())


def _find_rule_matches(rule: PatternRule, values_only: bool) -> Column:
    def extract_secret(match: Column) -> Column:
        value = regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        return bind(
            value,
            lambda bound: when(
                length(bound) >= rule.min_length, bound if values_only else match
            ),
        )

    return _find_secret_matches(rule.pattern, extract_secret)


def _find_secret_matches(
    pattern: str, extract_secret: Callable[[Column], Column]
) -> Column:
    """Return the ``secret`` ending each match, if any, with its ``end`` and ``byte_end``; null if nothing matches.

    Spark returns the matches without their offsets, so offsets are computed as prefix sums of gap and match lengths.
    """

    def build_findings(matches: Column, segments: Column) -> Column:
        findings = arrays_zip(
            transform(matches, extract_secret).alias("secret"),
            prefix_scan(transform(segments, lambda segment: length(segment))).alias(
                "end"
            ),
            prefix_scan(
                transform(segments, lambda segment: octet_length(segment))
            ).alias("byte_end"),
        )
        return F.filter(findings, lambda finding: finding["secret"].isNotNull())

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(_sanitize_text(), pattern), 1, size(matches))
        segments = zip_with(gaps, matches, lambda gap, match: concat(gap, match))
        return when(
            size(matches) > 0,
            bind(segments, lambda bound: build_findings(matches, bound)),
        )

    return bind(regexp_extract_all(_sanitize_text(), lit(pattern), 0), locate_matches)


def _findings_to_spans(findings: Column, kind: str, rank: int) -> Column:
    return transform(
        findings,
        lambda finding: struct(
            (finding["end"] - length(finding["secret"])).alias("start"),
            lit(rank).alias("rank"),
            lit(kind).alias("kind"),
            finding["end"].alias("end"),
            (finding["byte_end"] - octet_length(finding["secret"])).alias("byte_start"),
            finding["byte_end"].alias("byte_end"),
        ),
    )


def _mask_spans(spans: Column, mask: str) -> Column:
    """Replace spans with ``mask``. Slices by byte offset, as character offsets would rescan the text for every span."""

    def join_gaps(raw: Column, max_ends: Column) -> Column:
        def get_gap_before(start: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            is_boundary = (index == 0) | (index == size(spans))
            return when(
                is_boundary | (start > prev_end),
                substr(raw, prev_end + 1, start - prev_end).cast("string"),
            )

        return array_join(
            transform(array_append(spans["byte_start"], length(raw)), get_gap_before),
            mask,
        )

    ends = prefix_scan(spans["byte_end"], greatest)
    return bind(
        _sanitize_text().cast("binary"),
        lambda raw: bind(ends, lambda max_ends: join_gaps(raw, max_ends)),
    )

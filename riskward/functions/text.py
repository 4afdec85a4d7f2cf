"""Clinical text helpers for phrase-based grading, report cells, procedure descriptions and free-text lab results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from riskward.functions.sql import (
    Sql,
    case_when,
    to_indicator,
    literal,
    matches,
    is_in,
    replace_pattern,
)
from riskward.functions.values import present

# Uninformative word prefixes in procedure descriptions, in the order they are stripped.
_TRANSPLANT_ID_PATTERNS = (r"unos\b", r"a[a-z]{2,3}[0-9]{3,4}\b", "moma")
_ROOM_PATTERN = r"room\s?\d+"
_STOP_WORD_PATTERNS = (r"\d+\b", "left", "right", r"post\b", "hours", "intra")
_ID_AND_ROOM_LABELS = ("unos", "moma", "room")

# Spine level abbreviations and their expansions.
_SPINE_LEVELS = {
    r"\bc\d+": "cervical spine ",
    r"\bt\d+": "thoracic spine ",
    r"\bl\d+": "lumbar spine ",
}

# Terms for a negative ("0") or positive ("1") result. Requiring three word characters avoids matching blood types.
_LAB_NEGATIONS = ("not", "none", "undetected")
_LAB_PATTERNS = {
    r"\w{3}\snegative": "0",
    r"\w{3}\spositive": "1",
    r"negative\s\w{3}": "0",
    r"positive\s\w{3}": "1",
    "nonreactive": "0",
}
_LAB_WORDS = {
    "0": ("negative", "trace", "rare"),
    "1": (
        "positive",
        "presumptive",
        "detected",
        "reactive",
        "repeatedly reactive",
        "1+",
        "2+",
        "3+",
        "4+",
        "small",
        "moderate",
        "large",
        "present",
    ),
}


def fold_case(text: Sql) -> Sql:
    """Lowercase text for phrase search, ensuring that only ASCII letters can match an ASCII phrase."""
    # The dotted capital I and the Kelvin sign are the only non-ASCII letters that lowercase to ASCII.
    return f"lower(replace(replace({text}, '\u0130', '?'), '\u212a', '?'))"


def contains_any(text: Sql, phrases: Iterable[str]) -> Sql:
    return (
        "("
        + " OR ".join(f"contains({text}, {literal(phrase)})" for phrase in phrases)
        + ")"
    )


def count_phrases(text: Sql, phrases: Iterable[str]) -> Sql:
    """Count how many of the phrases occur in the text; 0 for null text."""
    return (
        "("
        + " + ".join(to_indicator(contains_any(text, [phrase])) for phrase in phrases)
        + ")"
    )


def grade_by_phrases(text: Sql, scale: Mapping[int, Sequence[str]]) -> Sql:
    """Return the first grade in ``scale`` with a phrase in the text; 0 if none matches or the text is null."""
    return case_when(
        ((contains_any(text, phrases), str(grade)) for grade, phrases in scale.items()),
        "0",
    )


def raw_value(cell: Sql) -> Sql:
    """Extract the text between a report cell's first ``{`` and last ``}``, or null if there is no such pair."""
    pattern = r"(?s)\A[^{]*+\{(.*)\}"
    return f"get(regexp_extract_all({cell}, {literal(pattern)}, 1), 0)"


def _normalize_alphanumeric(text: Sql) -> Sql:
    return replace_pattern(f"lower({text})", "[^a-z0-9 ]", " ")


def _expand_spine_levels(text: Sql) -> Sql:
    for pattern, expansion in _SPINE_LEVELS.items():
        text = replace_pattern(text, pattern, expansion)
    return text


def _remove_prefix_matches(text: Sql, prefixes: Iterable[str]) -> Sql:
    for prefix in prefixes:
        text = replace_pattern(text, rf"\b{prefix}", " ")
    return text


def clean_procedure(text: Sql, drop_doctor_names: bool = False) -> Sql:
    """Normalize a procedure description to lowercase, single-spaced keywords; empty if none remain.

    Removes transplant ids, rooms, numbers, laterality and words of one or two characters, and expands spine levels.
    """
    noise_patterns = (*_TRANSPLANT_ID_PATTERNS, _ROOM_PATTERN, *_STOP_WORD_PATTERNS)
    # Stripping the prefixes sequentially is equivalent to matching each as an optional group of a single
    # regex, which scans the text once instead of ten times.
    prefix_regex = rf"(?<![^ ])(?={'|'.join(noise_patterns)})" + "".join(
        f"(?:{prefix})?+" for prefix in noise_patterns
    )
    text = replace_pattern(_normalize_alphanumeric(present(text)), prefix_regex, " ")
    if drop_doctor_names:
        text = replace_pattern(text, r"\bdr +[a-z]+")
    text = replace_pattern(
        _expand_spine_levels(text), r"(?: |(?<![^ ])[^ ]{1,2}+(?![^ ]))++", " "
    )
    return f"coalesce(trim(replace({text}, ' none', '')), '')"


def clean_procedure_minimal(text: Sql) -> Sql:
    """Like ``clean_procedure``, but preserves short words, id numbers, spacing and nulls."""
    text = _remove_prefix_matches(_normalize_alphanumeric(text), _STOP_WORD_PATTERNS)
    return _remove_prefix_matches(_expand_spine_levels(text), _ID_AND_ROOM_LABELS)


def words(cleaned_text: Sql) -> Sql:
    """Split space-separated text into non-empty tokens."""
    return f"array_remove(split({cleaned_text}, ' '), '')"


def lab_wording(result: Sql) -> Sql:
    """Lowercase a free-text lab result and remove comparison signs."""
    return f"replace(replace(lower({result}), '<', ''), '>', '')"


def lab_finding(wording: Sql) -> Sql:
    """Map ``lab_wording`` output to "0" (negative), "1" (positive) or null (cancelled). Other text is unchanged."""
    return case_when(
        [
            (contains_any(wording, _LAB_NEGATIONS), "'0'"),
            (contains_any(wording, ["cancel"]), "NULL"),
            # None of the exact terms matches a pattern, so the cheaper equality check can run first.
            *(
                (is_in(wording, terms), literal(finding))
                for finding, terms in _LAB_WORDS.items()
            ),
            *(
                (matches(wording, pattern), literal(finding))
                for pattern, finding in _LAB_PATTERNS.items()
            ),
        ],
        wording,
    )

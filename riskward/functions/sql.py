"""SQL quoting and the basic expression builders used by the other function modules."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

Sql = str


def column(name: str) -> Sql:
    """Quote a column name so that it may contain spaces, dots or commas."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> Sql:
    """Render a Python scalar or sequence as a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int)):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, date):
        return f"DATE '{value:%Y-%m-%d}'"
    if isinstance(value, str):
        # Spark applies variable substitution to "${...}" even inside string literals.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return array(literal(item) for item in value)


def double(value: float | None) -> Sql:
    """Render a double literal, using a typed null for None."""
    return "double(NULL)" if value is None else literal(float(value))


def array(items: Iterable[Sql]) -> Sql:
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, Sql]) -> Sql:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def bind(value: Sql, name: str, body: Sql) -> Sql:
    """Bind ``value`` to ``name`` within ``body``, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def to_indicator(condition: Sql) -> Sql:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def matches(text: Sql, pattern: str) -> Sql:
    """Check whether a Java regular expression matches anywhere in the text."""
    return f"regexp_like({text}, {literal(pattern)})"


def replace_pattern(text: Sql, pattern: str, replacement: str = "") -> Sql:
    """Replace every match of a Java regular expression."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def is_in(value: Sql, options: Iterable[Any]) -> Sql:
    """Check whether the value is in ``options``. A null value gives null, unless ``options`` is empty."""
    in_list = ", ".join(literal(option) for option in options)
    return f"({value} IN ({in_list}))" if in_list else "false"


def case_when(branches: Iterable[tuple[Sql, Sql]], otherwise: Sql = "NULL") -> Sql:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def _as_code_tuple(key: Any) -> tuple[Any, ...]:
    return key if isinstance(key, tuple) else (key,)


def recode(value: Sql, mapping: Mapping[Any, Any], otherwise: Sql = "NULL") -> Sql:
    """Map codes to targets in a single pass. Each key is a code or a tuple of codes with the same target."""
    return case_when(
        (
            (is_in(value, _as_code_tuple(key)), literal(target))
            for key, target in mapping.items()
        ),
        otherwise,
    )


def lookup(value: Sql, mapping: Mapping[Any, Any], otherwise: Sql = "NULL") -> Sql:
    """Like ``recode``, but evaluates the value only once. A null target falls back to ``otherwise``."""
    table = {
        code: target for key, target in mapping.items() for code in _as_code_tuple(key)
    }
    if not table:
        return otherwise
    return f"coalesce(map_from_arrays({literal(table.keys())}, {literal(table.values())})[{value}], {otherwise})"

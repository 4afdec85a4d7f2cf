"""Column rules that apply only when their input columns exist, so one rule set supports different feed schemas."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from riskward.functions.sql import Sql, column, literal
from riskward.operators.columns import project

OLD_SUFFIX = "_old"


@dataclass(frozen=True)
class Rule:
    """Spark SQL expressions keyed by output column, and the input columns they require."""

    inputs: tuple[str, ...]
    outputs: Mapping[str, Sql]


def one_to_one(source_col: str, expression: Sql, into: str | None = None) -> Rule:
    """Recode a column in place, or into a new one."""
    return Rule((source_col,), {into or source_col: expression})


def one_to_many(source_col: str, outputs: Mapping[str, Sql]) -> Rule:
    """Derive several columns from one."""
    return Rule((source_col,), outputs)


def many_to_one(source_cols: Sequence[str], expression: Sql, into: str) -> Rule:
    """Merge several columns into one."""
    return Rule(tuple(source_cols), {into: expression})


def constant(name: str, value: Any) -> Rule:
    """Add a column with a default value if it is missing from the input."""
    return Rule((), {name: literal(value)})


class RuleSet:
    """Rules evaluated against the same input row in a single projection. Chain rule sets to use earlier outputs.

    If several applicable rules produce the same output, the last takes precedence, so added rules override built-ins.
    """

    def __init__(self, *rules: Rule) -> None:
        self.rules = rules

    @classmethod
    def from_document(cls, document: Iterable[Mapping[str, Any]]) -> RuleSet:
        """Build a rule set from parsed JSON: ``[{"inputs": ["a", "b"], "outputs": {"c": "a + b"}}, ...]``."""
        return cls(
            *(Rule(tuple(rule["inputs"]), dict(rule["outputs"])) for rule in document)
        )

    def __add__(self, other: RuleSet) -> RuleSet:
        return RuleSet(*self.rules, *other.rules)

    def register(self, *rules: Rule) -> RuleSet:
        """Return a new rule set with the given rules appended."""
        return RuleSet(*self.rules, *rules)

    @property
    def inputs(self) -> list[str]:
        return list(dict.fromkeys(name for rule in self.rules for name in rule.inputs))

    def limited_to(self, outputs: Collection[str]) -> RuleSet:
        """Return a rule set pruned to the given output columns."""
        pruned_rules = (
            Rule(
                rule.inputs,
                {
                    name: expression
                    for name, expression in rule.outputs.items()
                    if name in outputs
                },
            )
            for rule in self.rules
        )
        return RuleSet(*(rule for rule in pruned_rules if rule.outputs))

    def derive(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Select only ``keep_cols`` and the outputs of the applicable rules."""
        return project(df, keep_cols, self._outputs(df.columns))

    def apply(self, df: DataFrame) -> DataFrame:
        """Append the outputs of the applicable rules to the input columns.

        Columns that a rule overwrites or merges with others are preserved with an ``_old`` suffix.
        """
        columns = df.columns
        outputs = self._outputs(columns)
        merged_cols = {
            name
            for rule in self._applicable(columns)
            if len(rule.inputs) > 1
            for name in rule.inputs
        }
        passthrough_exprs = {}
        for name in columns:
            new_name = name
            if name in outputs or name in merged_cols:
                while (
                    new_name in columns
                    or new_name in outputs
                    or new_name in passthrough_exprs
                ):
                    new_name += OLD_SUFFIX
            passthrough_exprs[new_name] = column(name)
        return project(df, [], {**passthrough_exprs, **outputs})

    def _applicable(self, columns: Collection[str]) -> list[Rule]:
        return [
            rule for rule in self.rules if all(name in columns for name in rule.inputs)
        ]

    def _outputs(self, columns: Collection[str]) -> dict[str, Sql]:
        return {
            name: expression
            for rule in self._applicable(columns)
            for name, expression in rule.outputs.items()
            if rule.inputs or name not in columns
        }


NO_RULES = RuleSet()

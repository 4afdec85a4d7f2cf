"""The metadata format in which sites store a fitted feature spec: name lists by kind, and parallel statistics lists.

One-hot indicators are named ``<feature>_<level>``, where the level is a number, ``False``, ``True``, a string, or
``nan`` for any other value. ``column_all_names`` defines the order of the model inputs and includes one placeholder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

PLACEHOLDER_FEATURE = "person_integer"

# The document key that lists the features of each kind.
_NAME_KEYS_BY_KIND = {
    "binary": "binary_var_name",
    "categorical": "categorical_name",
    "ordinal": "ordinal_variables",
    "continuous": "continuous_variables",
}
# For each scaled kind: (statistics key, feature names key within the statistics, fill values key, spec field used
# as the default fill value).
_SCALING_KEYS_BY_KIND = {
    "continuous": ("norm_value_cont", "cont_names", "train_mean_cont", "train_mean"),
    "ordinal": ("norm_value_ord", "ord_names", "train_median_ord", "train_median"),
}
_STATISTICS = ("mean", "std", "min", "max")
_LEVEL_LITERALS = {"False": 0, "True": 1, "nan": None}

MetadataDocument = Mapping[str, Any]


class ModelInput(NamedTuple):
    """A model input, with its name in the metadata (``element``) and in the spec's encoding (``input_name``)."""

    element: str
    feature: str
    level: float | str | None
    input_name: str


def elements(document: MetadataDocument) -> list[ModelInput]:
    """Return the model inputs in document order, excluding the placeholder."""
    indicators = {name: _parse_indicator(name) for name in document["encoded_var"]}
    names = (
        name for name in document["column_all_names"] if name != PLACEHOLDER_FEATURE
    )
    return [
        indicators.get(name) or ModelInput(name, name, None, name) for name in names
    ]


def metadata_to_records(document: MetadataDocument) -> list[dict[str, Any]]:
    """Convert a metadata document to feature spec records, ordered by each feature's first model input."""
    records = {
        name: {"feature": name, "kind": kind}
        for kind, key in _NAME_KEYS_BY_KIND.items()
        for name in document[key]
    }
    for stats_key, names_key, fill_key, _ in _SCALING_KEYS_BY_KIND.values():
        parallel_lists = [document[stats_key][key] for key in (names_key, *_STATISTICS)]
        for name, *statistics, fill_value in zip(
            *parallel_lists, document[fill_key], strict=True
        ):
            train_stats = {
                f"train_{key}": value for key, value in zip(_STATISTICS, statistics)
            }
            records.get(name, {}).update(train_stats, fill_value=fill_value)
    for _, feature, level, _ in map(_parse_indicator, document["encoded_var"]):
        if level is not None:
            records.get(feature, {}).setdefault("levels", []).append(level)
    order = dict.fromkeys(
        [*(model_input.feature for model_input in elements(document)), *records]
    )
    return [records[name] for name in order if name in records]


def records_to_metadata(records: Sequence[Mapping[str, Any]]) -> MetadataDocument:
    """Convert feature spec records to a metadata document. The levels [0, 1] are serialized as False and True."""
    by_kind = {
        kind: [record for record in records if record["kind"] == kind]
        for kind in _NAME_KEYS_BY_KIND
    }
    document = {
        key: [record["feature"] for record in by_kind[kind]]
        for kind, key in _NAME_KEYS_BY_KIND.items()
    }
    for kind, (
        stats_key,
        names_key,
        fill_key,
        default_field,
    ) in _SCALING_KEYS_BY_KIND.items():
        statistics = {
            key: [record[f"train_{key}"] for record in by_kind[kind]]
            for key in _STATISTICS
        }
        document[stats_key] = {
            names_key: document[_NAME_KEYS_BY_KIND[kind]],
            **statistics,
        }
        document[fill_key] = [
            record[default_field if record["fill_value"] is None else "fill_value"]
            for record in by_kind[kind]
        ]
    levels = {
        record["feature"]: _serialize_levels(list(record["levels"]))
        for record in by_kind["categorical"]
    }
    indicators = [
        f"{feature}_{level}"
        for feature, values in levels.items()
        for level in (*values, "nan")
    ]
    non_categorical = [
        record["feature"] for record in records if record["kind"] != "categorical"
    ]
    inputs = [*non_categorical, PLACEHOLDER_FEATURE, *indicators]
    return document | {
        "levels": levels,
        "encoded_var": indicators,
        "column_all_names": inputs,
    }


def _serialize_levels(levels: list) -> list:
    return (
        [False, True]
        if levels == [0, 1]
        else [x if isinstance(x, str) else float(x) for x in levels]
    )


def _parse_indicator(name: str) -> ModelInput:
    feature, _, suffix = name.rpartition("_")
    level = (
        _LEVEL_LITERALS[suffix] if suffix in _LEVEL_LITERALS else _parse_level(suffix)
    )
    return ModelInput(
        name, feature, level, f"{feature}={'nan' if level is None else level}"
    )


def _parse_level(text: str) -> float | str:
    try:
        return int(value) if (value := float(text)).is_integer() else value
    except ValueError:
        return text

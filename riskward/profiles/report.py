"""Transform the cells of a report export into features for the mortality and kidney injury models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskward.functions.sql import Sql, column, recode
from riskward.functions.text import raw_value
from riskward.functions.values import measurement, parse_number, present
from riskward.operators.columns import conform_to_schema, map_columns, project
from riskward.sources.name_map import NameMap
from riskward.sources.schemas import REPORT_CATEGORICAL_FEATURES, REPORT_FEATURES

KEY_COLUMNS = ("row_id", "export_id", "mrn")
NO_ANESTHESIA = "0"

# Mappings from chart codes to case registry values. Unmapped values pass through unchanged.
CODE_MAPPINGS = {
    "lvef": {
        1: 0.08,
        2: 0.15,
        3: 0.25,
        4: 0.35,
        5: 0.45,
        6: 0.55,
        7: 0.65,
        8: 0.7,
        101: 0.6,
        102: 0.4,
        103: 0.33,
        104: 0.2,
        999: None,
    },
    "diastolic": {888: 2, 999: None},
    "mets": {1: 4, 2: 3, 3: 2, 4: 1, (888, 889): 5, 999: None},
}
ANESTHESIA_TYPES = {
    ("2", "5", "12"): "1",
    ("4", "9", "10", "11"): "2",
    "7": "4",
    ("6", "8", "999"): "Other",
}
SERVICES = {
    ("20", "60", "80", "170", "395"): "10",
    "30": "40",
    "140": "200",
    ("70", "350", "480"): "250",
    ("90", "160", "180"): "255",
    "150": "340",
    ("190", "490"): "666",
    ("130", "280"): "NA",
}


@dataclass(frozen=True)
class FeatureSet:
    """A model's ordered input features and their categorical subset. Defaults to those of the deployed models."""

    names: tuple[str, ...] = REPORT_FEATURES
    categories: tuple[str, ...] = REPORT_CATEGORICAL_FEATURES

    @classmethod
    def of(cls, names: NameMap) -> FeatureSet:
        """Build a feature set from all name map entries. ``str`` entries are categorical, except ``sex`` (0 or 1)."""
        return cls(
            tuple(names.by("field_name")),
            tuple(name for name in names.fields_of_type("str") if name != "sex"),
        )

    @property
    def numbers(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.categories)

    @property
    def raw_columns(self) -> tuple[str, ...]:
        """The features plus the anesthesia type, which determines who is scored even when it is not a feature."""
        return tuple(dict.fromkeys([*self.names, "anesthesia_type"]))


DEPLOYED_FEATURES = FeatureSet()


def _cast_features(
    df: DataFrame,
    keys: Sequence[str],
    features: FeatureSet,
    *extractors: Callable[[Sql], Sql],
) -> DataFrame:
    string_columns = ("mrn", "sex", *REPORT_CATEGORICAL_FEATURES, *features.categories)
    numeric_columns = tuple(
        name for name in features.names if name not in string_columns
    )
    conformed = conform_to_schema(
        df, keys, dict.fromkeys(features.raw_columns, "string")
    )
    return map_columns(
        conformed,
        {
            string_columns: [*extractors, present],
            numeric_columns: [*extractors, measurement],
        },
    )


def _recode_features(
    df: DataFrame, keys: Sequence[str], features: FeatureSet
) -> DataFrame:
    recode_exprs = {
        **{name: recode(name, codes, name) for name, codes in CODE_MAPPINGS.items()},
        "sex": f"nullif({parse_number('sex')}, 3D) - 1",
        "service": recode("service", SERVICES, "coalesce(service, 'NA')"),
        "anesthesia_type": recode(
            "anesthesia_type", ANESTHESIA_TYPES, "coalesce(anesthesia_type, 'Other')"
        ),
    }
    feature_exprs = {
        name: recode_exprs.get(name, column(name)) for name in features.names
    }
    return project(
        df,
        keys,
        {"excluded": f"anesthesia_type <=> '{NO_ANESTHESIA}'", **feature_exprs},
    )


def parse_cell_values(
    cells: DataFrame, features: FeatureSet = DEPLOYED_FEATURES
) -> DataFrame:
    """Extract and cast the raw value of each ``display {raw}`` cell. Absent, missing or unparseable values are null."""
    return _cast_features(cells, KEY_COLUMNS, features, raw_value)


def recode_cells(
    cells: DataFrame, features: FeatureSet = DEPLOYED_FEATURES
) -> DataFrame:
    """Return the keys, ``excluded`` (true for cases without anesthesia, which the models don't cover) and features."""
    return _recode_features(parse_cell_values(cells, features), KEY_COLUMNS, features)


def recode_raw_values(
    patients: DataFrame, keys: Sequence[str], features: FeatureSet = DEPLOYED_FEATURES
) -> DataFrame:
    """Like ``recode_cells``, but for patient values without display text, such as those in a request."""
    return _recode_features(_cast_features(patients, keys, features), keys, features)


def recode_included(
    cells: DataFrame, features: FeatureSet = DEPLOYED_FEATURES
) -> DataFrame:
    """Like ``recode_cells``, but filter out excluded rows before parsing any other cell."""
    if "anesthesia_type" in cells.columns:
        cells = cells.filter(
            f"NOT ({raw_value('anesthesia_type')} <=> '{NO_ANESTHESIA}')"
        )
    return recode_cells(cells, features)

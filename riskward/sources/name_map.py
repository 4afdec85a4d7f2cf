"""The name map, which links each feature's request field name, display name and case registry column name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from riskward.functions.sql import literal
from riskward.session import collect_with_limit
from riskward.sources import storage
from riskward.sources.tables import Inputs, read_table

MAX_ENTRIES = 10_000
FILE_NAME = "name_map.json"


@dataclass(frozen=True)
class NameMapEntry:
    """One feature's names, its type (``float``, ``int`` or ``str``) and, for a lab, the level of each finding."""

    field_name: str
    display_name: str
    train_name: str
    dtype: str
    lab_levels: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class NameMap:
    """The ordered entries of one profile. For duplicate names, the first entry takes precedence."""

    entries: tuple[NameMapEntry, ...]

    @classmethod
    def load(cls, spark: SparkSession, inputs: Inputs, profile: str) -> NameMap:
        """Load the name map for the ``feed`` (ICU) or ``report`` (mortality and kidney injury) profile.

        If the inputs include a ``level_map``, such as a document of lab, text and level, it replaces the lab levels
        of the ``feed`` profile.
        """
        table = read_table(spark, inputs, "name_map").filter(
            f"profile = {literal(profile)}"
        )
        rows = sorted(
            collect_with_limit(table, MAX_ENTRIES, "The name map"),
            key=lambda row: row.entry_no,
        )
        name_map = cls(
            tuple(
                NameMapEntry(
                    row.field_name,
                    row.display_name,
                    row.train_name,
                    row.dtype,
                    dict(getattr(row, "lab_levels", None) or ()),
                )
                for row in rows
            )
        )
        if (
            profile != "feed"
            or not isinstance(inputs, Mapping)
            or "level_map" not in inputs
        ):
            return name_map
        level_rows = collect_with_limit(
            read_table(spark, inputs, "level_map"), MAX_ENTRIES, "The level map"
        )
        return name_map.with_lab_levels(dict(level_rows))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the map alongside an artifact built with it, such as an extract or a model."""
        storage.write_document(spark, f"{folder}/{FILE_NAME}", asdict(self))

    @classmethod
    def saved_in(cls, spark: SparkSession, folder: str) -> NameMap | None:
        """Load the map that ``save`` wrote to a folder, or return None if there is none."""
        if not storage.exists(spark, path := f"{folder}/{FILE_NAME}"):
            return None
        return cls(
            tuple(
                NameMapEntry(**entry)
                for entry in storage.read_json_document(spark, path)["entries"]
            )
        )

    def with_lab_levels(self, levels: Mapping[str, Mapping[str, int]]) -> NameMap:
        """Return a copy with all lab levels replaced by ``levels``, adding entries for labs not yet in the map."""
        new_entries = (
            NameMapEntry(lab, lab, lab, "str")
            for lab in levels
            if lab not in self.by("field_name")
        )
        entries = (*self.entries, *new_entries)
        return NameMap(
            tuple(
                replace(entry, lab_levels=dict(levels.get(entry.field_name) or ()))
                for entry in entries
            )
        )

    def by(self, attribute: str) -> dict[str, NameMapEntry]:
        """Index the entries by ``field_name``, ``display_name`` or ``train_name``."""
        entries_by_name: dict[str, NameMapEntry] = {}
        for entry in self.entries:
            entries_by_name.setdefault(getattr(entry, attribute), entry)
        return entries_by_name

    def translation(self, source: str, target: str) -> dict[str, str]:
        """Return a mapping from one entry attribute to another, such as ``display_name`` to ``dtype``."""
        return {name: getattr(entry, target) for name, entry in self.by(source).items()}

    @staticmethod
    def detect_naming(columns: Iterable[str]) -> str:
        """Detect whether an export uses display names or field names. Only display names contain spaces."""
        return "display_name" if any(" " in name for name in columns) else "field_name"

    def fields_of_type(self, dtype: str) -> list[str]:
        return [
            name
            for name, entry in self.by("field_name").items()
            if entry.dtype == dtype
        ]

    def lab_levels(self, lab: str) -> dict[str, int]:
        entry = self.by("field_name").get(lab)
        return entry.lab_levels if entry else {}

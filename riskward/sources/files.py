"""Readers and writers for the file formats exported by the hospital's reporting tools.

A CSV cell may span lines, so each file is read by a single task and parallelism scales with the number of files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from riskward.functions.sql import Sql, array, column, literal, is_in, replace_pattern
from riskward.operators.columns import (
    aggregate,
    conform_to_schema,
    infer_types,
    project,
    union_by_name,
)
from riskward.session import cached, collect_with_limit
from riskward.sources.preambles import skip_preamble_and_header
from riskward.sources.schemas import to_ddl
from riskward.sources.storage import get_scanned_paths

PREAMBLE_LINES = 4
NULL_MARKER = "NA"

# Glob pattern matching a replay's result files.
RESULT_FILE_GLOB = "*[0-9]"

# Maximum number of files per input that may contain a quoted cell ending in a carriage return.
MAX_IRREGULAR_FILES = 100_000
_FILE_PATH_HASH = "xxhash64(_metadata.file_path)"

# Quoted fields with doubled inner quotes, and no trimming.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MULTILINE_CSV_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "recursiveFileLookup": "true",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header, in a format that ``read_csv`` can read back."""
    df.write.csv(path, header=True, **_CSV_OPTIONS)


def write_partitioned_text(
    lines: DataFrame, keys: Sequence[str], order_by: Sequence[str], folder: str
) -> None:
    """Write each document's ``text`` lines, in order, to a directory partitioned by its numeric or boolean keys.

    Concatenating a partition's files in name order yields the document. Each file is written by a single task.
    """
    sort_columns = [column(name) for name in (*keys, *order_by)]
    sorted_lines = lines.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    project(sorted_lines, [*keys, "text"], {}).write.partitionBy(*keys).text(folder)


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str], other_type: str = "string"
) -> DataFrame:
    """Read CSV files that share a header, casting columns to their declared ``types`` and the rest to ``other_type``.

    A file with a different header fails the job.
    """
    names = spark.read.csv(path, header=True, **_MULTILINE_CSV_OPTIONS).columns
    column_types = {name: types.get(name, other_type) for name in names}
    return conform_to_schema(
        union_by_name(_build_csv_scans(spark, path, names, header=True)),
        [],
        column_types,
    )


def read_csv_inferred(
    spark: SparkSession, path: str, as_text: Iterable[str] = ()
) -> DataFrame:
    """Read CSV files with an unknown schema, inferring types from all values. ``NA`` and empty fields are null.

    Code columns listed in ``as_text`` stay strings, which preserves their leading zeros.
    """
    raw = read_csv(spark, path, {})
    cleaned = project(
        raw,
        [],
        {
            name: f"nullif(nullif({column(name)}, '{NULL_MARKER}'), '')"
            for name in raw.columns
        },
    )
    return conform_to_schema(
        cleaned, [], infer_types(cleaned) | dict.fromkeys(as_text, "string")
    )


def read_report(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    preamble_lines: int = PREAMBLE_LINES,
) -> DataFrame:
    """Read CSV reports that start with preamble lines and a header. Field contents are preserved verbatim."""
    scans = _build_csv_scans(spark, path, list(types), header=False)
    return conform_to_schema(
        union_by_name(
            skip_preamble_and_header(records, preamble_lines) for records in scans
        ),
        [],
        types,
    )


def _build_csv_scans(
    spark: SparkSession, path: str, names: Sequence[str], header: bool
) -> list[DataFrame]:
    """Build scans that together return all records as strings, whether line endings are LF, CRLF or mixed.

    Records are split on LF and a trailing CR is stripped. That would also strip a CR at the end of a quoted cell, so
    files with such cells are read using the line ending of their first line, and rejected if they mix line endings.
    """

    def scan(line_sep: str, **options: str) -> DataFrame:
        reader = spark.read.schema(to_ddl(dict.fromkeys(names, "string")))
        return reader.csv(
            path, lineSep=line_sep, header=header, **_MULTILINE_CSV_OPTIONS | options
        )

    def first_line_value(expr: Sql) -> Sql:
        return f"first(if(opens, {expr}, NULL), true)"

    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    normalized_line = replace_pattern("lower(value)", r'[\r"\x{FEFF}]')
    aggregations = {
        "first_line": first_line_value(f"xxhash64({normalized_line})"),
        "is_windows": first_line_value(r"endswith(value, '\r')"),
        "is_odd": r"""bool_or(contains(value, '\r"'))""",
    }
    tagged_lines = lines.selectExpr(
        f"{_FILE_PATH_HASH} AS file", "_metadata.file_block_start = 0 AS opens", "value"
    )
    with cached(aggregate(tagged_lines, ["file"], aggregations)) as file_stats:
        if header and file_stats.select("first_line").distinct().count() > 1:
            raise ValueError(f"The files of {path} do not all have the same header")
        irregular_files = collect_with_limit(
            file_stats.filter("is_odd"),
            MAX_IRREGULAR_FILES,
            "The list of files with quoted carriage returns",
        )

    scans = [
        _strip_trailing_cr(
            scan("\n").filter(
                f"NOT {is_in(_FILE_PATH_HASH, (row.file for row in irregular_files))}"
            )
        )
    ]
    for is_windows in {row.is_windows for row in irregular_files}:
        file_filter = is_in(
            _FILE_PATH_HASH,
            (row.file for row in irregular_files if row.is_windows == is_windows),
        )
        scans.append(scan("\r\n" if is_windows else "\n").filter(file_filter))
        if _get_cell_counts(scans[-1]) != _get_cell_counts(
            scan("\n", ignoreTrailingWhiteSpace="true").filter(file_filter)
        ):
            raise ValueError(
                f"A file of {path} mixes line ends and has cells that end in a carriage return"
            )
    return scans


def _strip_trailing_cr(records: DataFrame) -> DataFrame:
    """Strip the CR left by CRLF line endings and drop blank lines.

    Assumes that no quoted cell ends in a CR, so any cell that does is the last in its record.
    """
    first_column, *other_columns = map(column, records.columns)
    is_blank = " AND ".join(
        [rf"{first_column} <=> '\r'", *(f"{name} IS NULL" for name in other_columns)]
    )
    strip_template = (
        r"if(endswith({0}, '\r'), nullif(left({0}, length({0}) - 1), ''), {0})"
    )
    return project(
        records.filter(f"NOT ({is_blank})"),
        [],
        {name: strip_template.format(column(name)) for name in records.columns},
    )


def _get_cell_counts(records: DataFrame) -> tuple:
    """Count non-blank cells and cells ending in a CR. Trimming unquoted cells must not change either count."""
    cells = records.selectExpr(
        f"explode({array(map(column, records.columns))}) AS cell"
    )
    return cells.selectExpr(
        r"count_if(cell RLIKE '[^\\x00-\\x20]')", r"count_if(endswith(cell, '\r'))"
    ).first()


def read_unquoted(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read comma-separated lines, treating quotes as literal text.

    Each line yields a row with its first column, its number of ``fields``, an ``ok`` flag for whether that number
    matches the schema, the remaining columns (null unless ``ok``) and the raw ``line``.
    """
    key, *value_columns = types
    lines = spark.read.text(path).filter(f"value != {literal(','.join(types))}")
    is_valid = f"size(parts) = {len(types)}"
    value_exprs = {
        name: f"if({is_valid}, try_cast(nullif(get(parts, {index}), '') AS {types[name]}), NULL)"
        for index, name in enumerate(value_columns, start=1)
    }
    leading_exprs = {
        key: f"try_cast(parts[0] AS {types[key]})",
        "fields": "size(parts)",
        "ok": is_valid,
    }
    return project(
        lines.selectExpr("value", "split(value, ',') AS parts"),
        [],
        {**leading_exprs, **value_exprs, "line": "value"},
    )


def read_keyed_json(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read a lookup stored as a single JSON object, such as ``{"hip": [0.1, 0.4]}``, into a key-value table."""
    key, value = types
    entries = (
        f"from_json(value, 'map<string, {types[value]}>', map('mode', 'FAILFAST'))"
    )
    return spark.read.text(path, wholetext=True).selectExpr(
        f"explode({entries}) AS ({column(key)}, {column(value)})"
    )


def read_documents(
    spark: SparkSession, folder: str, name_pattern: str = "*"
) -> DataFrame:
    """Read a folder recursively, returning one row of ``file_path`` and ``body`` per non-empty file."""
    return _load_documents(spark.read, folder, name_pattern)


def read_documents_stream(
    spark: SparkSession, folder: str, name_pattern: str, files_per_batch: int
) -> DataFrame:
    """Streaming version of ``read_documents`` that emits each file once."""
    return _load_documents(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch),
        folder,
        name_pattern,
    )


def get_source_folder(documents: DataFrame) -> str | None:
    """Return the folder that the documents are read from, or None if they come from a table."""
    return documents.schema["file_path"].metadata.get("folder")


def list_document_paths(documents: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every file that ``read_documents`` listed, including empty files.

    The result is empty for a DataFrame from any other source.
    """
    if not get_source_folder(documents):
        return documents.select("file_path").limit(0)
    return project(
        get_scanned_paths(documents),
        [],
        {"file_path": _decode_uri("regexp_replace(path, '^file:///', 'file:/')")},
    )


def list_empty_documents(
    spark: SparkSession, folder: str, name_pattern: str
) -> DataFrame:
    """Return rows for the empty files that ``read_documents`` skips, without opening any file."""
    documents = read_documents(spark, folder, name_pattern)
    return (
        list_document_paths(documents)
        .join(documents, "file_path", "left_anti")
        .selectExpr("*", "'' AS body")
    )


def _load_documents(
    reader: DataFrameReader | DataStreamReader, folder: str, name_pattern: str
) -> DataFrame:
    schema = "path string, modificationTime timestamp, length long, content binary"
    # With the default maxFileAge, a stream skips files more than a week older than the newest one it has seen.
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": name_pattern,
        "maxFileAge": "36500d",
    }
    path = F.expr(_decode_uri("_metadata.file_path")).alias(
        "file_path", metadata={"folder": folder}
    )
    return reader.load(folder, "binaryFile", schema, **options).select(
        path, F.expr("string(content) AS body")
    )


def _decode_uri(uri: Sql) -> Sql:
    return f"url_decode(replace({uri}, '+', '%2B'))"

"""Skip the preamble lines of a CSV report. This depends on row order, so it must run directly on the file scan."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def skip_preamble_and_header(df: DataFrame, preamble_lines: int) -> DataFrame:
    """Return the rows after each file's header, the first row in which at least half the cells are column names.

    The CSV parser drops blank lines, so the header is detected by content rather than by a fixed offset. The job
    fails if a file has no header in its first ``preamble_lines + 1`` rows, or if its columns are out of order.
    """
    names = df.columns

    def drop_leading_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path, file_batches in _group_by_file(batches):
            header_found, rows_checked = False, 0
            for batch in file_batches:
                while (
                    len(batch) and not header_found and rows_checked <= preamble_lines
                ):
                    header_found = _is_header(
                        [batch[name][0].as_py() for name in names], names, path
                    )
                    batch, rows_checked = batch[1:], rows_checked + 1
                if header_found:
                    yield batch.select(names)
            if not header_found:
                raise ValueError(
                    f"No header of {', '.join(names)} follows the preamble of {path}"
                )

    return df.selectExpr("*", "_metadata.file_path AS _file").mapInArrow(
        drop_leading_rows, df.schema
    )


def _is_header(cells: Sequence[str | None], names: Sequence[str], path: str) -> bool:
    normalized_cells = [
        "_".join(re.findall("[a-z0-9]+", (cell or "").lower())) for cell in cells
    ]
    matches = [
        (cell, name) for cell, name in zip(normalized_cells, names) if cell in names
    ]
    if 2 * len(matches) < len(names):
        return False
    if any(cell != name for cell, name in matches):
        raise ValueError(f"The header of {path} is not in the order {', '.join(names)}")
    return True


def _group_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    def split_at_file_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = [0, *pc.run_end_encode(batch["_file"]).run_ends.to_pylist()]
            yield from (batch[start:end] for start, end in pairwise(boundaries))

    return groupby(
        split_at_file_boundaries(), key=lambda batch: batch["_file"][0].as_py()
    )

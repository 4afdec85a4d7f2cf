"""Track replay progress as new result files arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskward.functions.sql import case_when, literal
from riskward.operators.columns import aggregate, with_columns, project, union_by_name
from riskward.operators.requests import IS_OK, parse_logged_requests
from riskward.operators.responses import parse_result_files, explode_stored_scores
from riskward.session import cached
from riskward.sources.files import (
    RESULT_FILE_GLOB,
    list_empty_documents,
    get_source_folder,
)
from riskward.streaming.tables import (
    AppendTable,
    TableLayout,
    UpsertTable,
    latest_by,
    start,
)

# Value of the ``shelf`` partition column. A replay processes the log in order, so a batch touches few partitions.
_BUCKET_EXPR = "int(pmod(log_row div 1000000, 1024))"
_FILES_LAYOUT = TableLayout(
    "file_path string, log_row bigint, scores array<string>, is_new boolean, shelf int",
    "shelf",
)
_REQUESTS_LAYOUT = TableLayout(
    "log_row bigint, logged boolean, entities int, files bigint, places array<int>, answered bigint, state string, "
    "shelf int",
    "shelf",
)
_STATE_CONDITIONS = {
    "orphan": "NOT logged",
    "rejected": "entities IS NULL",
    "missing": "files = 0",
    "failed": "answered = 0",
    "partial": "answered < entities",
}


class ReplayProgress:
    """Tracks in ``requests`` whether each logged request has been scored or needs to be replayed.

    The checkpoint records processed files, so later runs read only new ones. Each file is recorded in ``files``
    and its scores are appended to ``scores``. A batch reads existing rows only from its own ``log_row`` buckets.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.out_dir = out_dir
        self.files = AppendTable(spark, f"{out_dir}/files", _FILES_LAYOUT)
        self.scores = AppendTable(spark, f"{out_dir}/scores")
        self.requests = UpsertTable(
            spark, f"{out_dir}/requests", latest_by("log_row"), _REQUESTS_LAYOUT
        )

    def start(
        self, documents_df: DataFrame, log_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the stream. Only the first run reads the log, as batch 0 of ``requests``; micro-batches follow it."""
        entity_count_expr = f"if({IS_OK}, array_size(entity_ids), NULL)"
        initial_exprs = {
            "logged": "true",
            "entities": entity_count_expr,
            "files": "0L",
            "places": "CAST(array() AS array<int>)",
        }
        if not self.requests.changes.batch_ids():
            self.requests.upsert(
                _with_state(
                    project(parse_logged_requests(log_df), ["log_row"], initial_exprs)
                ),
                0,
            )
        return start(
            documents_df.writeStream.foreachBatch(
                partial(self._take, get_source_folder(documents_df))
            ),
            self.out_dir,
            every,
        )

    def read(self) -> DataFrame:
        """Return the patient, file and scored patient counts and ``state`` of each log row with a request or a file.

        ``state`` is the first match among ``orphan`` (no request), ``rejected``, ``missing`` (no file), ``failed``
        (no score), ``partial`` and ``complete``.
        """
        return self.requests.read().select(
            "log_row", "entities", "files", "answered", "state"
        )

    def _take(
        self, source_dir: str | None, documents_df: DataFrame, batch_id: int
    ) -> None:
        if not self.files.has(batch_id):
            # Spark returns no rows for the zero-byte files a crashed scorer leaves, so list them separately.
            empty_file_dfs = (
                [
                    list_empty_documents(
                        documents_df.sparkSession, source_dir, RESULT_FILE_GLOB
                    )
                ]
                if source_dir
                else []
            )
            results_df = with_columns(
                parse_result_files(
                    union_by_name([documents_df, *empty_file_dfs])
                ).filter("log_row IS NOT NULL"),
                {"shelf": _BUCKET_EXPR},
            )
            with cached(results_df):
                self.files.add(self._unseen(results_df), batch_id)
        # Derive the other tables from the persisted file records so all stay consistent if the job fails between writes.
        files_df = self.files.read([batch_id])
        scores_df = explode_stored_scores(
            files_df.select("file_path", "log_row", "scores")
        )
        self.scores.add(scores_df, batch_id)
        self.requests.upsert(self._advanced(files_df, scores_df), batch_id + 1)

    def _unseen(self, results_df: DataFrame) -> DataFrame:
        """Return new files, plus previously empty files that now have scores. The latter are not counted again."""
        seen_df = (
            self.files.read(only=_collect_buckets(results_df))
            .filter("is_new")
            .selectExpr("file_path", "false AS is_new")
        )
        flagged_df = results_df.join(seen_df, "file_path", "left").fillna(
            {"is_new": True}
        )
        return flagged_df.filter("is_new OR scores IS NOT NULL")

    def _advanced(self, files_df: DataFrame, scores_df: DataFrame) -> DataFrame:
        """Return updated rows for the requests that the given files belong to."""
        file_counts_df = aggregate(
            files_df, ["log_row"], {"new_files": "count_if(is_new)"}
        )
        positions_df = aggregate(
            scores_df.filter("score IS NOT NULL"),
            ["log_row"],
            {"new_places": "collect_set(pos)"},
        )
        previous_df = self.requests.read(only=_collect_buckets(files_df)).join(
            file_counts_df, "log_row", "left_semi"
        )
        all_positions_expr = (
            "array_union(coalesce(places, array()), coalesce(new_places, array()))"
        )
        merge_exprs = {
            "logged": "logged <=> true",
            "entities": "entities",
            "files": "coalesce(files, 0) + new_files",
            "places": f"filter({all_positions_expr}, pos -> pos < entities)",
        }
        joined_df = file_counts_df.join(positions_df, "log_row", "left").join(
            previous_df, "log_row", "left"
        )
        return _with_state(project(joined_df, ["log_row"], merge_exprs))


def _collect_buckets(df: DataFrame) -> list[int]:
    return df.selectExpr("collect_set(shelf)").first()[0]


def _with_state(requests_df: DataFrame) -> DataFrame:
    state_expr = case_when(
        ((condition, literal(name)) for name, condition in _STATE_CONDITIONS.items()),
        "'complete'",
    )
    return with_columns(
        with_columns(requests_df, {"answered": "bigint(array_size(places))"}),
        {"state": state_expr, "shelf": _BUCKET_EXPR},
    )

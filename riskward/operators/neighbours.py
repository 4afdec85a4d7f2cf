"""As-of and nearest-neighbour joins: match a value to the latest point at or before it, or to the closest point.

The distinct values of both sides are ranked together in evenly sized ranges, and neighbours are then found with an
equi-join on the rank. This avoids generating non-matching pairs and sorting a large group in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskward.functions.sql import column, literal, struct
from riskward.operators.columns import aggregate, with_columns, project, union_by_name
from riskward.operators.ranks import ROWS_PER_RANGE, with_running_totals
from riskward.sources.storage import materialize


def latest_points(
    probes: DataFrame,
    points: DataFrame,
    groups: Sequence[str],
    value: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """As-of join each distinct numeric probe ``value`` to the latest ``point`` at or before it in the same group.

    ``point`` is a struct of the points' remaining columns followed by the value. Ties resolve to the smallest struct.
    Null values and null group keys never match, and unmatched probes are dropped.
    """
    return _find_neighbours(
        probes,
        _deduplicate_points(points, groups, value),
        groups,
        value,
        [0],
        rows_per_range,
    ).drop("_step")


def nearest_points(
    probes: DataFrame,
    points: DataFrame,
    groups: Sequence[str],
    value: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Like ``latest_points``, but match the point with the smallest absolute difference, including rounding effects."""
    distinct_points_df = _deduplicate_points(points, groups, value)
    probe_keys = [*groups, value]
    distance = f"abs({column(value)} - point.{column(value)})"
    nearest_agg = {"_best": f"min(struct({distance} AS distance, point))"}
    neighbours_df = _find_neighbours(
        probes, distinct_points_df, groups, value, [-1, 0, 1, 2], rows_per_range
    )
    nearest_df = materialize(
        aggregate(
            neighbours_df,
            probe_keys,
            nearest_agg | {"_next": f"min(if(_step IN (-1, 2), {distance}, NULL))"},
        )
    )
    # Rounding can make points beyond the two adjacent ones tie for nearest. Only then is the whole group searched.
    is_ambiguous = "_next <=> _best.distance"
    if not nearest_df.filter(is_ambiguous).isEmpty():
        candidates_df = project(nearest_df.filter(is_ambiguous), probe_keys, {}).join(
            distinct_points_df.drop(value), list(groups)
        )
        nearest_df = union_by_name(
            [
                nearest_df.filter(f"NOT {is_ambiguous}"),
                aggregate(candidates_df, probe_keys, nearest_agg),
            ]
        )
    return project(nearest_df, probe_keys, {"point": "_best.point"})


def _deduplicate_points(
    points: DataFrame, groups: Sequence[str], value: str
) -> DataFrame:
    fields = [*(name for name in points.columns if name not in (*groups, value)), value]
    min_point_agg = {"point": f"min({struct({name: column(name) for name in fields})})"}
    return aggregate(
        points.filter(f"{column(value)} IS NOT NULL"), [*groups, value], min_point_agg
    )


def _find_neighbours(
    probes: DataFrame,
    points: DataFrame,
    groups: Sequence[str],
    value: str,
    rank_offsets: list[int],
    rows_per_range: int,
) -> DataFrame:
    """Return the points at the given rank offsets (``_step``) from each probe's as-of match."""
    combined_df = union_by_name(
        [project(probes, [*groups, value], {}).distinct(), points]
    ).filter(f"{column(value)} IS NOT NULL")
    agg_exprs = {
        "_n": "count(point)",
        "_asked": "bool_or(point IS NULL)",
        "point": "min(point)",
    }
    cumulative_df = with_running_totals(
        aggregate(combined_df, [*groups, value], agg_exprs),
        groups,
        value,
        ["_n"],
        rows_per_range,
    )
    ranked_df = with_columns(cumulative_df, {"_rank": "_n_below + _n"})
    ranked_probes_df = project(
        ranked_df.filter("_asked"),
        [*groups, value, "_rank"],
        {"_step": f"explode({literal(rank_offsets)})"},
    )
    ranked_points_df = project(
        ranked_df.filter("_n > 0"), [*groups, "_rank", "point"], {}
    )
    return (
        with_columns(ranked_probes_df, {"_rank": "_rank + _step"})
        .join(ranked_points_df, [*groups, "_rank"])
        .drop("_rank")
    )

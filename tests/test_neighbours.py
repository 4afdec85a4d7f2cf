"""Compare as-of and nearest-neighbour joins with a brute-force search."""

from __future__ import annotations

import random

import pytest

from riskward.operators.neighbours import latest_points, nearest_points
from tests.support import make_df, collect_sorted_tuples


@pytest.mark.parametrize(
    "rows_per_range", [10**6, 20], ids=["one range", "many ranges"]
)
def test_asof_and_nearest_joins_match_brute_force(spark, rows_per_range):
    rng = random.Random(5)
    points = [
        (rng.choice("aab"), rng.randrange(40) / 2, rng.randrange(30)) for _ in range(80)
    ]
    # All points are equidistant from 1e300 in double precision.
    probes = [(rng.choice("aabc"), rng.randrange(-8, 90) / 4) for _ in range(200)] + [
        ("a", 1e300)
    ]
    null_key_rows = [("a", None, 0), (None, 3.0, 0)]
    probes_df = make_df(spark, "g string, x double", probes + null_key_rows)
    points_df = make_df(spark, "g string, x double, n int", points + null_key_rows)

    expected_latest, expected_nearest = [], []
    for group, x in set(probes):
        candidates = [(n, value) for g, value, n in points if g == group]
        if preceding := [point for point in candidates if point[1] <= x]:
            expected_latest.append(
                (group, x, *min(preceding, key=lambda point: (-point[1], point)))
            )
        if candidates:
            expected_nearest.append(
                (
                    group,
                    x,
                    *min(candidates, key=lambda point: (abs(x - point[1]), point)),
                )
            )
    for join_fn, expected in (
        (latest_points, expected_latest),
        (nearest_points, expected_nearest),
    ):
        actual_df = join_fn(
            probes_df, points_df, ["g"], "x", rows_per_range
        ).selectExpr("g", "x", "point.n", "point.x AS found")
        assert collect_sorted_tuples(actual_df) == sorted(expected)

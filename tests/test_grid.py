import itertools
import math

import pytest

from arcmatch.functions.grid import LADDERS
from arcmatch.operators import grid
from tests.support import (
    assert_same_rows,
    generate_edge_case_points,
    create_df,
    is_valid,
)

pytestmark = pytest.mark.concurrent


def test_ladders_have_expected_number_of_levels():
    assert {name: len(set(levels)) for name, levels in LADDERS.items()} == {
        "coarse": 7,
        "fine": 46,
    }


def test_chooses_smallest_grid_level_exceeding_radius(spark):
    extents = create_df(spark, [(10.0,), (70.0,), (90.0,)], "max_abs_lat DOUBLE")
    grids = grid.choose_grids(extents, [0.01, 5, 50, 1000])
    chosen = {row[:3]: row[3:5] for row in grids.collect()}
    assert chosen[10, "coarse", 0.01] == (10000, 1)
    assert chosen[10, "fine", 5] == (100, 5)
    assert chosen[10, "fine", 1000] == (0.1, 1)
    assert chosen[70, "coarse", 50] == chosen[70, "fine", 50] == (1, 2)
    assert chosen[70, "fine", 0.01] == (10000, 3)
    assert chosen[70, "fine", 1000] == chosen[90, "coarse", 0.01] == (None, None)


def test_cell_indices_round_down_and_wrap_longitude(spark):
    rows = [(1, -0.05, -0.05), (2, 0.0, 180.0), (3, 0.0, -180.0), (4, math.nan, 0.0)]
    points = create_df(spark, rows)
    cell_keys = grid.with_cell_key(grid.assign_cells(points, 10)).select(
        "id", "cell_key"
    )
    assert_same_rows(cell_keys, [(1, "-1|3599"), (2, "0|1800"), (3, "0|1800")])


def test_wrapped_neighbor_ring_has_no_duplicate_cells(spark):
    cells = grid.assign_cells(create_df(spark, [(1, 0.0, 0.0)]), 1 / 120)
    neighbors = grid.expand_neighbors(cells, 1 / 120, 2).select("cell_y", "cell_x")
    assert_same_rows(neighbors, [(y, x) for y in range(-2, 3) for x in range(3)])


@pytest.mark.parametrize(
    ("cells_per_degree", "ring"), [(1000, 0), (100, 3), (1, 9), (0.1, 1), (0.025, 5)]
)
def test_candidates_are_pairs_in_neighboring_cells(spark, cells_per_degree, ring):
    left = generate_edge_case_points(1, 12)
    right = generate_edge_case_points(2, 12)

    def are_neighbors(a, b):
        ya, xa, yb, xb = (
            math.floor(angle * cells_per_degree) for angle in (*a[1:], *b[1:])
        )
        dy, dx = abs(ya - yb), abs(xa - xb)
        return max(dy, min(dx, round(360 * cells_per_degree) - dx)) <= ring

    all_pairs = itertools.product(filter(is_valid, left), filter(is_valid, right))
    expected = [(a.id, b.id) for a, b in all_pairs if are_neighbors(a, b)]
    pairs = grid.candidate_pairs(
        create_df(spark, left), create_df(spark, right), cells_per_degree, ring
    )
    assert_same_rows(pairs.select("left_id", "right_id"), expected)


@pytest.mark.parametrize(
    ("cells_per_degree", "ring"), [(0, 1), (0.123, 1), (math.nan, 1), (1, -1), (1, 1.5)]
)
def test_rejects_invalid_grid_parameters(spark, cells_per_degree, ring):
    with pytest.raises(ValueError, match="whole number"):
        grid.candidate_pairs(
            create_df(spark, []), create_df(spark, []), cells_per_degree, ring
        )

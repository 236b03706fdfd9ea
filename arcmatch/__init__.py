"""Exact great-circle joins and proximity analytics on PySpark."""

from arcmatch.operators.joins import (
    distance_join,
    self_join,
    with_distance,
    within_radius,
)
from arcmatch.operators.nearest import nearest
from arcmatch.operators.neighborhood import (
    aggregate_within,
    having_neighbor,
    lacking_neighbor,
)
from arcmatch.operators.points import InvalidInputError, as_points

__all__ = [
    "InvalidInputError",
    "aggregate_within",
    "as_points",
    "distance_join",
    "having_neighbor",
    "lacking_neighbor",
    "nearest",
    "self_join",
    "with_distance",
    "within_radius",
]

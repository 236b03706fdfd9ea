"""Joins on closeness and likeness together.

Both joins here put a piece of the text into the join key, so that a crowd of unlike places on one
spot is never compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    transform,
)

from arcmatch.functions.sphere import is_valid_position
from arcmatch.operators.clusters import build_spanning_edges
from arcmatch.operators.graphs import connected_components
from arcmatch.operators.joins import self_join
from arcmatch.plans import zones
from arcmatch.plans.balance import ensure_parallelism
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.crowds import has_hotspots

# So many of the commonest tokens are ranked by frequency; all others count as equally rare.
_RANKED_TOKENS = 256

# 64 bits, of which every token of `tokens` sets one.
_SIGNATURE_SQL = (
    "aggregate(tokens, 0L, (bits, token) -> bits | shiftleft(1L, hash(token)))"
)

_TEXT_SEGMENTS = 4


def similar_sets_nearby(
    points: DataFrame,
    id_column: str,
    tokens: Column,
    radius_km: float,
    min_similarity: float,
    min_shared: int = 1,
) -> DataFrame:
    """Pairs of different points within the radius whose sets of strings are alike.

    Returns ``first_id`` (the smaller), ``second_id``, their Jaccard ``similarity`` and
    ``distance_km``. Two sets that share enough must share one of their rarest tokens (prefix
    filtering; Chaudhuri, Ganti and Kaushik, 2006), and are compared under the first such token.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity!r}"
        )
    points = ensure_parallelism(points.filter(is_valid_position()))
    sets = materialize(points.select(id_column, "lat", "lon", tokens.alias("tokens")))
    size = F.size("tokens")
    described = {
        "tokens": _sort_tokens_by_frequency(sets),
        "size": size,
        "signature": expr(_SIGNATURE_SQL),
    }
    sets = materialize(sets.filter(size >= max(min_shared, 1)).withColumns(described))
    needed = greatest(ceil(size * min_similarity - 1e-9), lit(min_shared)).cast("int")
    keyed = sets.withColumn("token", explode(F.slice("tokens", 1, size - needed + 1)))

    # Every bit in which two signatures differ proves a token that only one of the sets has.
    sizes = col("first_size") + col("second_size")
    allowed = sizes * ((1 - min_similarity) / (1 + min_similarity)) + 1e-9
    shared = F.size("shared")
    return (
        self_join(keyed, id_column, radius_km, on=["token"])
        .filter(expr("bit_count(first_signature ^ second_signature)") <= allowed)
        # Coming from a generator, the intersection is not copied into each test below.
        .selectExpr(
            "*",
            "explode(array(array_intersect(first_tokens, second_tokens))) AS shared",
        )
        .withColumn("similarity", shared / (sizes - shared))
        .filter((get("shared", 0) == col("token")) & (shared >= min_shared))
        .filter(col("similarity") >= min_similarity)
        .select("first_id", "second_id", "similarity", "distance_km")
    )


def group_near_duplicates(
    points: DataFrame, id_column: str, text: Column, radius_km: float
) -> DataFrame:
    """Chain points within the radius whose texts differ by at most one edit into groups.

    Returns the id and ``component``, the smallest id of its group, for every point that is in a
    group with others. Null and empty texts link to nothing.
    """
    named = points.select(
        col(id_column).alias("node"), "lat", "lon", text.alias("text")
    )
    named = materialize(named).filter("text <> ''")
    probes, targets, on = named, named, []
    located = (
        zones.with_position_columns(named, side) for side in (zones.PROBE, zones.TARGET)
    )
    if has_hotspots(zones.cell_join(*located, radius_km)):
        probes = _with_edit_blocking_keys(named, [0, 1])
        targets = _with_edit_blocking_keys(named, [0])
        on = ["key"]
    targets = targets.withColumnRenamed("text", "other")
    links = build_spanning_edges(probes, targets, radius_km, on, by=["other"])
    links = links.filter("a <> b AND levenshtein(text, other, 1) >= 0")
    return connected_components(links).withColumnRenamed("node", id_column)


def _sort_tokens_by_frequency(sets: DataFrame) -> Column:
    """The column ``tokens`` in one order for all rows, with the commonest last."""
    counts = sets.select(explode("tokens").alias("token")).groupBy("token").count()
    commonest = counts.orderBy(desc("count"), "token").take(_RANKED_TOKENS)
    ascending = lit([row.token for row in reversed(commonest)]).cast("array<string>")

    def ranked(token: Column) -> Column:
        return struct(array_position(ascending, token), token.alias("token"))

    return sort_array(transform("tokens", ranked))["token"]


def _with_edit_blocking_keys(rows: DataFrame, longer_by: list[int]) -> DataFrame:
    """Copy rows under each ``key`` that they may share with a text that is so much longer.

    A single edit touches one segment of the longer text, so both texts agree on all the rest.
    """
    start, end = (
        f"int(size * (segment + {step}) DIV {_TEXT_SEGMENTS})" for step in (0, 1)
    )
    key = f"xxhash64(size, segment, left(text, {start}), right(text, size - {end}))"
    return (
        rows.withColumn(
            "size", explode(array(*(length("text") + n for n in longer_by)))
        )
        .withColumn("segment", explode(lit(list(range(_TEXT_SEGMENTS)))))
        .select(*rows.columns, expr(key).alias("key"))
    )

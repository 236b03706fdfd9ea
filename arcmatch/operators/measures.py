"""Aggregates of the targets around a point, and the steps that compute them at any density."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    lit,
    sort_array,
    when,
)

from arcmatch.functions.names import check_no_column_conflicts, quoted_columns, quoted
from arcmatch.functions.sphere import (
    CHORD_TOLERANCE,
    chord_of,
    double_sql,
    chord_to_km_sql,
)
from arcmatch.kernels.tables import AggregationSpec, aggregate_tile
from arcmatch.operators.points import union_points
from arcmatch.plans import zones
from arcmatch.plans.balance import BalancedJoin, LookupTable
from arcmatch.plans.blocks import (
    MAX_CHORD_SQL,
    MIN_CHORD_SQL,
    BlockLevel,
    subdivide_blocks,
    map_tiles,
)
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.crowds import Hotspots
from arcmatch.plans.zones import (
    PAIR_CHORD_SQL,
    PROBE,
    SEARCH_RADIUS_CHORD,
    SEARCH_RADIUS_KM,
    TARGET,
)

RING = "ring_index"

# Crowds are cut up anyway, so radii below this need no grid of their own.
_MIN_TIER_KM = 1.0

# A tile is aggregated about this many times faster than a join could go through its pairs.
_TILE_SPEEDUP = 30


@dataclass(frozen=True)
class Measure:
    """An aggregate that can be merged from parts. The functions below make them.

    Attributes:
        value: What one target contributes.
        merge: 'sum', 'min' or 'max'.
        within_km: Only targets this close take part; by default all within the search radius.
        weight: For a sum, the factor of a contribution, given its distance in kilometres.
        follows: For an extreme, another measure whose extreme picks the target to report.
    """

    value: Column | str
    merge: str
    within_km: float | None = None
    weight: Callable | None = None
    follows: str | None = None


def count(within_km: float | None = None) -> Measure:
    return Measure(expr("1L"), "sum", within_km)


def total(value: Column | str, within_km: float | None = None) -> Measure:
    """The sum of whole or floating-point numbers; 0 without targets."""
    return Measure(value, "sum", within_km)


def weighted_total(value: Column | str, weight: Callable) -> Measure:
    """A sum that depends on each distance, and so visits all pairs of different positions.

    ``weight`` is applied to columns and to arrays, so it may only use arithmetic operators.
    """
    return Measure(value, "sum", weight=weight)


def smallest(value: Column | str, within_km: float | None = None) -> Measure:
    return Measure(value, "min", within_km)


def largest(value: Column | str, within_km: float | None = None) -> Measure:
    return Measure(value, "max", within_km)


def at_smallest(value: Column | str, measure: str) -> Measure:
    """The value of the target that gives the `smallest` measure of the given name."""
    return Measure(value, "min", follows=measure)


@dataclass(frozen=True)
class Aggregation:
    """The steps of aggregating measures per value of ``by``."""

    measures: Mapping[str, Measure]
    by: Sequence[str] = ()
    ring_edges_km: Sequence[float] = ()

    @cached_property
    def edges_km(self) -> list[float]:
        """The distances that divide rings: the given ones, and the radii of measures."""
        radii = (measure.within_km for measure in self.measures.values())
        return sorted({*self.ring_edges_km, *radii} - {None})

    def join(
        self,
        points: DataFrame,
        targets: DataFrame,
        radius_km: float | str,
        on: Sequence[str] = (),
        cell_radii: float = zones.CELL_RADII,
    ) -> BalancedJoin:
        """The cell join of the points with targets that hold a column per measure."""
        check_no_column_conflicts(points, [*self.by, *self.measures])
        values = [measure.value for measure in self.measures.values()]
        targets = zones.with_position_columns(targets, TARGET).select(
            *TARGET, *on, *self.by, *values
        )
        targets = targets.toDF(*TARGET, *on, *self.by, *self.measures)
        probes = zones.with_position_columns(points, PROBE)
        return zones.cell_join(
            probes,
            targets,
            radius_km,
            on,
            cell_radii=cell_radii,
            finest_tier_km=_MIN_TIER_KM,
        )

    def evaluate(self, pairs: DataFrame) -> DataFrame:
        """Add `RING` to joined rows, and weigh their measures by distance."""
        km = expr(chord_to_km_sql("_chord"))
        weighted = {
            n: col(n) * m.weight(km) for n, m in self.measures.items() if m.weight
        }
        measured = self._with_ring(
            pairs.selectExpr("*", f"{PAIR_CHORD_SQL} AS _chord"), "_chord"
        )
        inner = self._inner_chord(RING)
        outer = self._inner_chord(f"{RING} + 1")
        on_edge = expr(
            f"_chord <= {inner} + {CHORD_TOLERANCE} OR _chord >= {outer} - {CHORD_TOLERANCE}"
        )
        ring = when(on_edge & bool(self.edges_km), self._exact_ring()).otherwise(
            col(RING)
        )
        return measured.withColumns({RING: ring, **weighted})

    def merged(self, by_ring: bool = True) -> list[Column]:
        """The measures' aggregates. With ``by_ring``, each skips the rings beyond its radius."""

        def counted(name: str) -> str:
            within_km = self.measures[name].within_km
            if within_km is None or not by_ring:
                return quoted(name)
            return (
                f"if({RING} <= {self.edges_km.index(within_km)}, {quoted(name)}, NULL)"
            )

        def aggregate(name: str, measure: Measure) -> str:
            if measure.follows:
                return f"{measure.merge}_by({quoted(name)}, {counted(measure.follows)})"
            return f"{measure.merge}({counted(name)})"

        return [
            expr(aggregate(name, m)).alias(name) for name, m in self.measures.items()
        ]

    def with_defaults(self, answers: DataFrame) -> DataFrame:
        sums = (
            name for name, measure in self.measures.items() if measure.merge == "sum"
        )
        return answers.withColumns({name: coalesce(name, lit(0)) for name in sums})

    def in_crowd(self, crowd: Hotspots, *grouping: str) -> DataFrame:
        """The measures for each value of a crowd's ``answer_keys``, ``by`` and ``grouping``."""
        parts = []

        def open_blocks(level: BlockLevel) -> DataFrame:
            opened, settled = self._visit(level)
            parts.append(settled)
            return opened

        spots = materialize(self._condense(crowd.targets, [*crowd.keys, *TARGET]))
        summary = [] if self.by else self.merged(by_ring=False)
        tiles = subdivide_blocks(
            BalancedJoin(crowd.sites, spots, crowd.keys), open_blocks, summary
        )
        rest = self._in_tiles(tiles, crowd.answer_keys)
        rows = union_points(
            rest, *(part.select(quoted_columns(rest)) for part in parts)
        )
        return rows.groupBy(*crowd.answer_keys, *grouping, *self.by).agg(*self.merged())

    def _visit(self, level: BlockLevel) -> tuple[DataFrame, DataFrame]:
        """The blocks that a probe must open, and the summaries of those that lie in one ring."""
        visits = level.visits().selectExpr("*", f"{MIN_CHORD_SQL} AS _near")
        visits = self._with_ring(visits, "_near")
        is_inside = f"{MAX_CHORD_SQL} < least({SEARCH_RADIUS_CHORD}, {self._inner_chord(f'{RING} + 1')})"
        # Coming from a generator, the verdict is not worked out again in each filter that uses it.
        visits = visits.selectExpr("*", f"explode(array({is_inside})) AS _whole")
        whole = col("_whole")
        whole &= not any(measure.weight for measure in self.measures.values())
        settled = visits.filter(whole)
        if self.by:
            summaries = self._condense(level.members, level.block_keys)
            settled = LookupTable(summaries, level.block_keys).join(settled)
        return visits.filter(~whole), settled

    def _in_tiles(self, join: BalancedJoin, answer_keys: Sequence[str]) -> DataFrame:
        recipes = [
            AggregationSpec(n, m.merge, m.follows or n, m.weight)
            for n, m in self.measures.items()
        ]
        edges = [chord_of(edge) for edge in self.edges_km]
        position = [TARGET.lat, TARGET.lon]
        by = list(self.by)
        work = partial(
            aggregate_tile, recipes=recipes, position=position, by=by, edges=edges
        )
        types = {
            RING: lit(0),
            **{n: lit(0.0) for n, m in self.measures.items() if m.weight},
        }
        columns = [*position, *by, RING, *map(quoted, self.measures)]
        result = join.right.withColumns(types).select(columns)
        is_certain = col(TARGET.lat).isNull()
        return (
            map_tiles(join, work, result.schema, _TILE_SPEEDUP, answer_keys)
            .filter(is_certain | (zones.pair_distance_km() <= col(SEARCH_RADIUS_KM)))
            .withColumn(RING, when(is_certain, col(RING)).otherwise(self._exact_ring()))
            .select(*answer_keys, *columns[len(position) :])
        )

    def _condense(self, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
        return targets.groupBy(*keys, *self.by).agg(*self.merged(by_ring=False))

    def _with_ring(self, rows: DataFrame, chord: str) -> DataFrame:
        """Add `RING`, the number of edges below ``chord``, by a binary search in an array.

        A branch per edge would make the generated code too long for the JVM to compile.
        """
        lowest, edges_left = self._lowest_ring(chord)
        rows = rows.withColumn(RING, lowest)
        for power in reversed(range(edges_left.bit_length())):
            further = f"{RING} + {1 << power}"
            is_beyond = f"{chord} > {self._inner_chord(further)}"
            rows = rows.withColumn(RING, expr(f"if({is_beyond}, {further}, {RING})"))
        return rows

    def _lowest_ring(self, chord: str) -> tuple[Column, int]:
        """Where the search for a chord's ring starts, and how many edges it may still pass.

        With evenly spaced edges that is one at most, as chords grow a little slower than arcs.
        """
        edges = [chord_of(edge) for edge in self.edges_km]
        width = min(edges, default=0) + CHORD_TOLERANCE
        if len(edges) < 2 or any(
            int(edge / width) != n for n, edge in enumerate(edges)
        ):
            return lit(0), len(edges)
        ring = f"int(least(greatest({chord}, 0) / {double_sql(width)}, {len(edges)}))"
        # A ring that could be null would be computed again for the filter that a join on it infers.
        return expr(f"coalesce({ring}, 0)"), 1

    def _inner_chord(self, ring: str) -> str:
        """The chord at which a ring begins. Beyond the last ring, it is longer than any can be."""
        unused = (1 << len(self.edges_km).bit_length()) - len(self.edges_km)
        chords = [-1, *map(chord_of, self.edges_km), *[3] * unused]
        return f"get(array({', '.join(map(double_sql, chords))}), {ring})"

    def _exact_ring(self) -> Column:
        """How many of the edges are below a pair's haversine distance."""
        edges = expr(f"array({', '.join(map(double_sql, self.edges_km))})").cast(
            "array<double>"
        )
        with_pair = sort_array(concat(edges, array(zones.pair_distance_km())))
        return coalesce(
            array_position(with_pair, zones.pair_distance_km()).cast("int") - 1, lit(0)
        )

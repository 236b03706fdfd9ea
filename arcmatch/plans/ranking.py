"""The stages of a k-nearest-neighbour search.

Sorting every candidate would dominate the cost, so an upper bound on the k-th distance is computed
first; any k targets provide one. With few targets in the search radius, the bound is a hash
aggregate over the probe's cell. Otherwise, a probe searches the target region that contains it,
and then only the other regions within its bound.

Regions are a poor fit for targets split into many groups. In that case, or when only the bound is
needed, probes and targets are sorted together along a space-filling curve. This places k good
candidates next to each probe at any density (Yao, Li and Kumar, "K Nearest Neighbor Queries and
KNN-Joins in Large Relational Databases", 2010), and the resulting bound becomes the probe's join
radius. Hotspot cells of a join are searched by blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_json, when
from pyspark.sql.types import DoubleType, IntegerType, StructField

from arcmatch.functions.names import quoted_columns, quoted
from arcmatch.functions.sphere import (
    CHORD_TOLERANCE,
    EARTH_RADIUS_KM,
    HALF_CIRCUMFERENCE_KM,
    chord_of,
    z_order_index,
    double_sql,
    haversine_km,
    chord_to_km_sql,
    km_to_millimetres,
    is_valid_position,
)
from arcmatch.kernels.neighbors import RegionKnnSearch
from arcmatch.kernels.tables import nearest_in_tile
from arcmatch.plans import blocks, zones
from arcmatch.plans.balance import BalancedJoin, row_hash
from arcmatch.plans.blocks import BLOCK_ROWS, MAX_CHORD_SQL, MIN_CHORD_SQL
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.crowds import SITE, Hotspots, process_probes, group_by_probe
from arcmatch.plans.limits import TASK_ROWS, estimate_shuffle_partitions
from arcmatch.plans.ordered import SLICE, assign_range_slices, top_per_group
from arcmatch.plans.regions import REGION, Regions
from arcmatch.plans.zones import (
    PAIR_CHORD_SQL,
    PROBE,
    SEARCH_RADIUS_CHORD,
    SEARCH_RADIUS_KM,
    TARGET,
)

RANK = "neighbor_rank"

# A target whose distance plus penalty exceeds this bound cannot be in a probe's top k.
BOUND_KM = "_bound_km"

# Bounds are widened by this much, so that they include all targets that tie after rounding.
_TIE_TOLERANCE_KM = 3e-6

# Bounds below _NEAR_KM share one grid. Those beyond _FAR_KM search the whole globe at once,
# which avoids replicating every target to additional grids for a few remote probes.
_NEAR_KM, _FAR_KM = 1 / 8, 512

# Searching a tile is about this many times faster than evaluating its pairs in a join.
_TILE_SPEEDUP = 300

_UNBOUNDED = "double('infinity')"

_FINAL_RANK = "_final_rank"

# Either another region for the probe to search, with its radius, or a target's final rank.
_METADATA_FIELDS = (
    StructField(REGION, IntegerType()),
    StructField(SEARCH_RADIUS_CHORD, DoubleType()),
    StructField(_FINAL_RANK, IntegerType()),
)


@dataclass(frozen=True)
class NearestSearch:
    """A search for the top ``k`` targets of each probe, returning their ``payload`` columns.

    Probes and targets carry the columns from `zones.with_position_columns`, unless noted.
    ``key``, ``on``, ``how`` and ``penalty_km`` are as in `arcmatch.nearest`.
    """

    k: int
    target_id: str
    payload: Sequence[str]
    limit_km: float = HALF_CIRCUMFERENCE_KM
    penalty_km: str | None = None

    @property
    def answer(self) -> list[str]:
        return [*map(quoted, self.payload), "distance_km", RANK]

    def within_reach(
        self, join: BalancedJoin, key: Sequence[str], how: str, has_spots: bool = False
    ) -> DataFrame:
        """Compute a bound from the targets in each probe's search radius, and rank those within it.

        Targets are hashed into ``k`` buckets. The bucket minima come from ``k`` distinct targets,
        so the largest of them is an upper bound, which about ``k * ln(k)`` candidates pass.
        Set ``has_spots`` if the targets have already been filtered by `best_per_spot`.
        """

        def process_regular(regular_join: BalancedJoin) -> DataFrame:
            sides = regular_join.arrange_for_many(left_key=key)
            bound = expr(
                f"{self._worst_of_lots(self._quick_cost)} + {_TIE_TOLERANCE_KM} AS {BOUND_KM}"
            )
            bounded_probes = group_by_probe(
                sides.join(how, zones.is_within_search_radius()), sides, key, [bound]
            )
            pruned_targets = (
                sides.right
                if has_spots
                else self.best_per_spot(sides.right, sides.keys)
            )
            is_within_bound = (
                expr(f"{self._quick_cost} <= {BOUND_KM}")
                & zones.is_within_search_radius()
            )
            candidates = sides._replace(left=bounded_probes, right=pruned_targets).join(
                how, is_within_bound
            )
            ranked = self._rank(candidates, [*sides.keys, *key])
            return ranked.select(*quoted_columns(regular_join.left), *self.answer)

        return process_probes(join, process_regular, self.in_crowd, how)

    def by_region(
        self, points: DataFrame, targets: DataFrame, key: Sequence[str], how: str
    ) -> DataFrame:
        """Search the region containing each point, then any others that could hold a better target.

        ``points`` is a plain point table. Neither side's unit vectors are shuffled or stored, and
        a result is shuffled only if it spans several regions or involves a near tie.
        """
        position = [TARGET.lat, TARGET.lon]
        payload = list(map(quoted, self.payload))
        pruned_targets = materialize(
            self.best_per_spot(targets.select(*position, *payload), [])
        )
        regions = Regions(pruned_targets, position)
        key_exprs = {
            f"_key_{index}": to_json(name) if "<" in dtype else col(name)
            for index, (name, (_, dtype)) in enumerate(
                zip(key, points.select(*key).dtypes)
            )
        }
        derived_cols = {
            PROBE.lat: expr("double(lat)"),
            PROBE.lon: expr("double(lon)"),
            **key_exprs,
        }
        kernel_cols = PROBE[:2], position, list(key_exprs), SEARCH_RADIUS_CHORD, REGION
        kernel = RegionKnnSearch(
            *kernel_cols, self.k, self.penalty_km, _TIE_TOLERANCE_KM
        )
        probe_cols = [*key, "lat", "lon"]
        tile_rows = max(TASK_ROWS.of(points.sparkSession) // 2, 1)

        def search(
            target_regions: Regions, probes: DataFrame, kernel: RegionKnnSearch
        ) -> DataFrame:
            matches = target_regions.search(
                probes,
                kernel,
                tile_rows,
                F.hash(*probe_cols),
                derived_cols,
                _METADATA_FIELDS,
            )
            distance = haversine_km("double(lat)", "double(lon)", *position)
            return matches.withColumn("distance_km", distance).drop(*position)

        probes = regions.at_home(points.filter(is_valid_position()), ["lat", "lon"])
        probes = probes.withColumn(SEARCH_RADIUS_CHORD, lit(chord_of(self.limit_km)))
        if regions.count == 1:
            return self._merge(search(regions, probes, kernel), key, how)
        matches = materialize(
            search(regions, probes, kernel._replace(boxes=regions.boxes))
        )
        is_forwarded = col(REGION).isNotNull()
        is_final = col(_FINAL_RANK).isNotNull()
        forwarded_probes = materialize(
            matches.filter(is_forwarded).select(quoted_columns(probes))
        )
        border_regions = regions.reached_by(
            forwarded_probes, ["lat", "lon"], SEARCH_RADIUS_CHORD
        )
        unranked = matches.filter(~is_forwarded & ~is_final).union(
            search(border_regions, forwarded_probes, kernel)
        )
        final_matches = matches.filter(is_final).withColumn(RANK, col(_FINAL_RANK))
        return final_matches.union(self._merge(unranked, key, how))

    def with_bound(
        self, probes: DataFrame, targets: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Add `BOUND_KM`, from the ``k`` targets before and after each probe on the Z-order curve.

        The bound is infinite for a probe with too few targets in its slice of the curve.
        """
        targets = targets.select(
            *on,
            z_order_index(TARGET.lat, TARGET.lon).alias("_curve"),
            expr(
                f"struct({', '.join(TARGET.vector)}, {self._penalty} AS penalty) AS _beside"
            ),
        )
        combined = probes.withColumn("_curve", z_order_index(PROBE.lat, PROBE.lon))
        combined = combined.unionByName(targets, allowMissingColumns=True)
        curve_window = Window.partitionBy(SLICE, *on).orderBy("_curve")
        neighbor_cols = {
            f"_{window_fn}_{offset}": expr(
                f"{window_fn}(_beside, {offset}) IGNORE NULLS"
            ).over(curve_window)
            for window_fn in ("lag", "lead")
            for offset in range(1, self.k + 1)
        }

        def bound_sql(target_col: str) -> str:
            axes = zip(PROBE.vector, TARGET.vector, strict=True)
            chord = zones.length_sql([f"{p} - {target_col}.{t}" for p, t in axes])
            return self._bound_from(
                f"({chord} + {CHORD_TOLERANCE})", f"{target_col}.penalty"
            )

        kth_bound = f"sort_array(array({', '.join(map(bound_sql, neighbor_cols))}))[{self.k - 1}]"
        num_partitions = estimate_shuffle_partitions(combined)
        return materialize(
            assign_range_slices(
                combined, [*on, "_curve", row_hash(probes)], 4 * num_partitions
            )
            .repartition(num_partitions, SLICE, *on)
            .withColumns(neighbor_cols)
            .filter("_beside IS NULL")
            .select(*quoted_columns(probes), expr(f"{kth_bound} AS {BOUND_KM}"))
        )

    def within_bound(
        self,
        bounded_probes: DataFrame,
        pruned_targets: DataFrame,
        key: Sequence[str],
        on: Sequence[str],
        how: str,
    ) -> DataFrame:
        """Rank the targets from `best_per_spot` that are within each probe's bound."""
        limit_km = double_sql(self.limit_km)
        grid_km = f"least(if({BOUND_KM} < {_FAR_KM}, {BOUND_KM}, NULL), {limit_km})"
        # A search with a distance limit needs fewer coarse grids, so it can afford a finer one.
        finest_km = _NEAR_KM if self.limit_km > _FAR_KM else _NEAR_KM / 8
        grid_join = zones.cell_join(
            bounded_probes, pruned_targets, grid_km, on, finest_tier_km=finest_km
        )
        probes = zones.with_search_radius(
            grid_join.left, f"least({BOUND_KM}, {limit_km})"
        ).drop(BOUND_KM)
        join = BalancedJoin(
            probes, grid_join.right, grid_join.keys, grid_join.left_profile
        )
        return self.within_reach(join, key, how, has_spots=True)

    def in_crowd(self, hotspots: Hotspots) -> DataFrame:
        """Narrow each hotspot site's search to a few blocks, then rank their top candidates."""
        kth_penalty = f"least({self._worst_of_lots(self._penalty)}, max({self._penalty})) AS _kth_penalty"
        penalty_aggs = [
            expr(f"min({self._penalty}) AS _least_penalty"),
            expr(kth_penalty),
        ]
        pruned_targets = materialize(
            self.best_per_spot(hotspots.targets, hotspots.keys)
        )
        join = BalancedJoin(hotspots.sites, pruned_targets, hotspots.keys)
        join = blocks.subdivide_blocks(join, self._open_blocks, penalty_aggs)

        target_schema = pruned_targets.select(
            *TARGET, *map(quoted, self.payload)
        ).schema
        options = {
            "columns": target_schema.names,
            "k": self.k,
            "penalty": self.penalty_km,
        }
        kernel = partial(nearest_in_tile, **options, tie_km=_TIE_TOLERANCE_KM)
        candidates = blocks.map_tiles(join, kernel, target_schema, _TILE_SPEEDUP)
        within_radius = candidates.filter(
            zones.pair_distance_km() <= col(SEARCH_RADIUS_KM)
        )
        return self._rank(within_radius, [SITE]).select(SITE, *self.answer)

    def best_per_spot(self, targets: DataFrame, on: Sequence[str]) -> DataFrame:
        """Keep the top ``k`` targets per location. All tie on distance, but no others can match."""
        order = [km_to_millimetres(self._penalty), self.target_id]
        location_keys = [*on, TARGET.lat, TARGET.lon]
        return top_per_group(targets, location_keys, order, self.k, "_place").drop(
            "_place"
        )

    def _open_blocks(self, level: blocks.BlockLevel) -> DataFrame:
        """Return the blocks that could hold one of a probe's top ``k`` targets.

        The bound comes from the far corner of the probe's best block with at least ``k`` targets.
        """
        block_bound = self._bound_from(MAX_CHORD_SQL, "_kth_penalty")
        bound = f"min(if({BLOCK_ROWS} >= {self.k}, {block_bound}, {_UNBOUNDED})) AS {BOUND_KM}"
        bounded_probes = (
            level.visits()
            .groupBy(level.probes.columns)
            .agg(expr(bound))
            .withColumn(BOUND_KM, F.min(BOUND_KM).over(Window.partitionBy(SITE)))
        )
        bounded_probes = materialize(
            zones.with_search_radius(
                bounded_probes, f"least({BOUND_KM}, {SEARCH_RADIUS_KM})"
            )
        )
        min_cost = self._cost(MIN_CHORD_SQL, "_least_penalty")
        return (
            level._replace(probes=bounded_probes)
            .visits()
            .filter(f"{min_cost} <= {BOUND_KM}")
        )

    def _merge(self, candidates: DataFrame, key: Sequence[str], how: str) -> DataFrame:
        """Merge and rank each point's candidates from one or more regions."""
        # Every point has a row here. A left join keeps unmatched points, with null result columns.
        in_range = col("distance_km") <= self.limit_km
        result_cols = {
            n: when(in_range, col(quoted(n))) for n in [*self.payload, "distance_km"]
        }
        candidates = (
            candidates.filter(in_range)
            if how == "inner"
            else candidates.withColumns(result_cols)
        )
        order = [self._exact_cost.asc_nulls_last(), self.target_id]
        candidates = candidates.repartition(
            estimate_shuffle_partitions(candidates), *key
        )
        ranked = top_per_group(candidates, [*key, "lat", "lon"], order, self.k, RANK)
        is_matched = col("distance_km").isNotNull()
        ranked = ranked.filter(is_matched | (col(RANK) == 1))
        return ranked.withColumn(RANK, when(is_matched, col(RANK)))

    def _rank(self, candidates: DataFrame, probe_keys: Sequence[str]) -> DataFrame:
        order = [self._exact_cost, self.target_id]
        with_distance = candidates.withColumn("distance_km", zones.pair_distance_km())
        ranked = top_per_group(with_distance, probe_keys, order, self.k, RANK)
        return ranked.withColumn(RANK, expr(f"if(distance_km IS NULL, NULL, {RANK})"))

    @property
    def _penalty(self) -> str:
        return quoted(self.penalty_km) if self.penalty_km else "0D"

    @property
    def _exact_cost(self) -> Column:
        return km_to_millimetres("distance_km") + km_to_millimetres(self._penalty)

    @property
    def _quick_cost(self) -> str:
        """SQL for the cost used to prune candidates.

        Without a penalty this is the chord length, which sorts like the distance, never exceeds
        it, and is cheaper to compute.
        """
        if self.penalty_km:
            return self._cost(PAIR_CHORD_SQL, self._penalty)
        return f"{PAIR_CHORD_SQL} * {EARTH_RADIUS_KM}D"

    @staticmethod
    def _cost(chord: str, penalty: str) -> str:
        return f"({chord_to_km_sql(chord)} + {penalty})"

    def _bound_from(self, chord: str, penalty: str) -> str:
        """Return SQL for a target's bound, or infinity if it is missing or beyond the limit."""
        bound = f"{self._cost(chord, penalty)} + {_TIE_TOLERANCE_KM}"
        return f"if({chord} < {double_sql(chord_of(self.limit_km))}, {bound}, {_UNBOUNDED})"

    def _worst_of_lots(self, value: str) -> str:
        bucket = (
            f"pmod(hash({quoted(self.target_id)}), {self.k})" if self.k > 1 else "0"
        )
        bucket_minima = (
            f"min(if({bucket} = {index}, {value}, {_UNBOUNDED}))"
            for index in range(self.k)
        )
        return f"greatest({', '.join(bucket_minima)}, 0)"

"""Point-in-time (as-of) proximity queries against versioned places."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    explode,
    expr,
    lit,
    unix_micros,
)

from arcmatch.functions.names import quoted_columns
from arcmatch.operators.measures import Aggregation, Measure
from arcmatch.operators.points import union_points
from arcmatch.plans import zones
from arcmatch.plans.balance import BalancedJoin
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.crowds import (
    SITE,
    Hotspots,
    process_probes,
    group_by_probe,
    has_hotspots,
)
from arcmatch.plans.ordered import with_preceding_max

# Sentinels, in microseconds, that sort before and after every real timestamp.
_BEGINNING, _END = -(1 << 61), 1 << 61

_VALIDITY_COLUMNS = ("valid_from", "valid_until")
_AS_OF_CONDITION = "valid_from <= _moment AND _moment < valid_until"
_SPLITS_PER_PERIOD = 32


def with_validity(
    versions: DataFrame, key: str, changed_at: str, change_id: str
) -> DataFrame:
    """Add ``valid_from`` and ``valid_until`` (exclusive), in microseconds, to versions of places.

    A version is valid until the next one with the same ``key``; a null ``changed_at`` means it has
    no lower bound. Versions with the same timestamp are deduplicated to the greatest ``change_id``.
    """
    valid_from = coalesce(unix_micros(changed_at), lit(_BEGINNING))
    newest_first = {"_age": -valid_from, "_tie": bitwise_not(change_id)}
    with_next_version = with_preceding_max(
        versions.withColumns(newest_first),
        [key],
        list(newest_first),
        col("_age"),
        "_next_age",
    )
    return with_next_version.select(
        *quoted_columns(versions),
        valid_from.alias("valid_from"),
        coalesce(-col("_next_age"), lit(_END)).alias("valid_until"),
    ).filter("valid_from < valid_until")


def aggregate_as_of(
    events: DataFrame,
    versions: DataFrame,
    radius_km: float,
    measures: Mapping[str, Measure],
    *,
    key: Sequence[str],
    happened_at: str,
) -> DataFrame:
    """Like `aggregate_within`, over the `with_validity` versions valid at each event's time."""
    aggregation = Aggregation(measures)
    timed_events = events.withColumn("_moment", unix_micros(happened_at))

    def aggregate_regular(join: BalancedJoin) -> DataFrame:
        sides = join.arrange_for_many(left_key=key)
        pairs = aggregation.evaluate(
            sides.join("left", expr(_AS_OF_CONDITION) & zones.is_within_search_radius())
        )
        grouped = group_by_probe(pairs, sides, key, aggregation.merged())
        return grouped.select(*quoted_columns(events), *measures)

    def aggregate_hotspots(hotspots: Hotspots) -> DataFrame:
        return (
            _aggregate_by_period(hotspots, aggregation)
            .groupBy(SITE)
            .agg(*aggregation.merged())
        )

    join = replace(aggregation, by=_VALIDITY_COLUMNS).join(
        timed_events, versions, radius_km
    )
    return aggregation.with_defaults(
        process_probes(join, aggregate_regular, aggregate_hotspots, also=["_moment"])
    )


def _aggregate_by_period(hotspots: Hotspots, aggregation: Aggregation) -> DataFrame:
    """Compute partial aggregates for events near many places, or near one with many versions.

    Versions that are valid for a whole period are aggregated like static places, and only the rest
    are checked pairwise. The initial period spans all events, and is split into shorter ones for as
    long as the pairwise join has hotspots.
    """
    min_time, max_time = (
        t or 0
        for t in hotspots.sites.selectExpr("min(_moment)", "max(_moment)").first()
    )
    width = 1 << (max_time - min_time).bit_length()
    versions = _clip_validity(hotspots.targets, f"{min_time}L", f"{min_time + width}L")
    partials, keys = [], [*hotspots.keys, "_period"]
    while True:
        period_sql = f"({{}} - {min_time}L) DIV {width}L".format
        periods = (
            f"sequence({period_sql('valid_from')}, {period_sql('valid_until - 1')})"
        )
        start = f"_period * {width}L + {min_time}L"
        versions = versions.withColumn("_period", explode(expr(periods)))
        versions = materialize(_clip_validity(versions, start, f"{start} + {width}L"))
        sites = hotspots.sites.withColumn("_period", expr(period_sql("_moment")))

        spans_period = expr(f"valid_until - valid_from = {width}L")
        partials.append(
            aggregation.in_crowd(Hotspots(sites, versions.filter(spans_period), keys))
        )
        versions = versions.filter(~spans_period)
        join = BalancedJoin(sites, versions, keys)
        if width == 1 or not has_hotspots(join):
            break
        width = max(width // _SPLITS_PER_PERIOD, 1)
    partials.append(
        aggregation.evaluate(
            join.pairs(expr(_AS_OF_CONDITION) & zones.is_within_search_radius())
        )
    )
    return union_points(
        *(partial.select(SITE, *aggregation.measures) for partial in partials)
    )


def _clip_validity(versions: DataFrame, start: str, end: str) -> DataFrame:
    """Return the versions that overlap ``[start, end)``, with their validity clipped to it."""
    bounds = f"greatest(valid_from, {start})", f"least(valid_until, {end})"
    clipped = versions.withColumns(
        dict(zip(_VALIDITY_COLUMNS, map(expr, bounds), strict=True))
    )
    return clipped.filter("valid_from < valid_until")

"""Regional analyses: town geometry, spatial clustering and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from arcmatch.functions.sphere import z_order_index, haversine_km
from arcmatch.operators import clusters
from arcmatch.operators.centres import compute_footprints, compute_geometric_medians
from arcmatch.operators.graphs import shortest_paths
from arcmatch.operators.joins import distance_join
from arcmatch.operators.nearest import nearest
from arcmatch.operators.points import aggregate_by_position, tag_source, union_points
from arcmatch.operators.routes import join_points_to_routes
from arcmatch.plans.balance import LookupTable, balanced_join
from arcmatch.plans.checkpoints import materialize
from arcmatch.sources.tables import read_points, read_town_centres


def town_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centre, radius and longitude span of each town's restaurants.

    The results are valid anywhere on the globe.
    """
    return compute_footprints(
        read_points(spark, data_dir, "restaurants"), "town_id"
    ).select(
        "town_id",
        col("points").alias("restaurants"),
        "centre_lat",
        "centre_lon",
        F.round("reach_km", 6).alias("reach_km"),
        F.round("lon_span", 6).alias("lon_span"),
    )


def town_median_point(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Compute the geometric median of each town's restaurants, e.g. to locate a depot.

    Restaurants more than ``radius_km`` from the town centre are excluded as outliers.
    """
    centres = read_town_centres(spark, data_dir)
    restaurants = read_points(spark, data_dir, "restaurants", "town_id")
    restaurants = balanced_join(restaurants, centres, ["town_id"])
    inliers = restaurants.filter(
        haversine_km("lat", "lon", "town_lat", "town_lon") <= radius_km
    )
    medians = compute_geometric_medians(
        materialize(inliers.drop("town_lat", "town_lon")), "town_id"
    )
    return medians.withColumnRenamed("points", "restaurants")


def routes_from_airports(
    spark: SparkSession, data_dir: str, range_km: float = 50.0
) -> DataFrame:
    """Compute the shortest path length from any airport to each town.

    Paths can stop only in towns, and each leg is at most ``range_km`` long.
    """
    towns = read_points(spark, data_dir, "towns", "town_id")
    airports = read_points(spark, data_dir, "airports", "airport_id")
    nodes = aggregate_by_position(towns, F.min("town_id").alias("node"))
    nodes = nearest(
        nodes, airports, key=["node"], target_id="airport_id", max_km=range_km
    )
    nodes = materialize(
        nodes.select("node", "lat", "lon", col("distance_km").alias("cost"))
    )

    # A direct leg from the nearest airport is optimal, so nodes with one need no incoming edges.
    indirect_nodes = nodes.filter(col("cost").isNull())
    edges = distance_join(
        nodes.drop("cost"), indirect_nodes.drop("cost"), range_km
    ).withColumnsRenamed(
        {"left_node": "source", "right_node": "target", "distance_km": "length"}
    )
    source_nodes = nodes.filter(col("cost").isNotNull())
    routes = shortest_paths(edges, source_nodes, z_order_index("left_lat", "left_lon"))
    reachable_nodes = nodes.drop("cost").join(routes, "node")
    town_routes = LookupTable(reachable_nodes, ["lat", "lon"]).join(towns, "left")
    return town_routes.select("town_id", col("cost").alias("route_km"))


def proximity_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Find local markets as connected components of restaurant-hotel pairs within ``radius_km``."""
    sources = ("restaurant", "hotel")
    tables = (
        read_points(
            spark, data_dir, f"{source}s", col(f"{source}_id").alias("place_id")
        )
        for source in sources
    )
    labelled = clusters.bipartite_clusters(*tables, "place_id", radius_km)
    places = union_points(*map(tag_source, labelled, sources))
    cluster_sizes = places.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    places_with_size = LookupTable(cluster_sizes, ["cluster_id"]).join(places)
    return places_with_size.select("source", "place_id", "cluster_id", "cluster_size")


def density_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = 0.1, min_restaurants: int = 5
) -> DataFrame:
    """Cluster restaurants by density to separate dining districts of any shape from noise."""
    restaurants = read_points(spark, data_dir, "restaurants")
    return clusters.density_clusters(
        restaurants, "restaurant_id", radius_km, min_restaurants
    )


def restaurants_along_routes(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Return the restaurants near the direct route from each town to its nearest airport."""
    towns = read_points(spark, data_dir, "towns", "town_id")
    destination_cols = col("lat").alias("to_lat"), col("lon").alias("to_lon")
    airports = read_points(spark, data_dir, "airports", "airport_id", *destination_cols)
    routes = nearest(
        towns, airports, key=["town_id"], target_id="airport_id", how="inner"
    )
    routes = routes.selectExpr(
        "town_id",
        "airport_id",
        "lat AS from_lat",
        "lon AS from_lon",
        "to_lat",
        "to_lon",
    )
    restaurants = read_points(spark, data_dir, "restaurants", "restaurant_id")
    matches = join_points_to_routes(restaurants, routes, radius_km)
    return matches.select("town_id", "airport_id", "restaurant_id", "distance_km")

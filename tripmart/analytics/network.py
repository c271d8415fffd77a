"""Flight network analysis. Bookings are first aggregated to one row per route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count

from tripmart.functions.text import normalize_text
from tripmart.operators.cooccurrence import cooccurrences
from tripmart.operators.graph import shortest_paths, page_rank
from tripmart.operators.joins import lookup_join
from tripmart.plans.bookings import filter_not_null
from tripmart.sources.schemas import ROUTE_COLUMNS
from tripmart.storage.scratch import materialize, materialize_with_count

MIN_SHARED_CUSTOMERS = 2


def rank_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by booked seats."""
    route_weights = flights.groupBy(*ROUTE_COLUMNS).agg(count("*").alias("weight"))
    scores = page_rank(
        airports.select("airport_id"), _build_route_edges(route_weights, airports)
    )
    return scores.toDF("airport_id", "score")


def find_cheapest_connections(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Find the cheapest path over economy routes between each pair of connected airports.

    A route's edge cost is the lowest positive price at which it was ever booked.
    """
    economy = flights.filter(
        (col("price") > 0) & (normalize_text("travel_class") == "economy")
    )
    min_fares = economy.groupBy(*ROUTE_COLUMNS).agg(F.min("price").alias("cost"))
    edges = materialize(_build_route_edges(min_fares, airports))
    direct_fares = edges.withColumnRenamed("cost", "direct_price")
    connections = lookup_join(shortest_paths(edges), direct_fares, ["src", "dst"])
    return connections.toDF(*ROUTE_COLUMNS, "total_price", "legs", "direct_price")


def _build_route_edges(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Convert routes to ``src``/``dst`` edges, dropping self-loops and unknown airports."""
    edges = routes.withColumnsRenamed({"airport_src": "src", "airport_dst": "dst"})
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, airports.select(col("airport_id").alias(endpoint)), endpoint, "inner"
        )
    return edges.filter("src <> dst")


def compute_destination_affinity(flights: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for destination pairs sharing at least two customers.

    ``lift`` is the ratio of observed co-occurrence to that expected under independence. Each
    customer's destination set is bounded by the number of airports, even for an agency account.
    """
    baskets, customer_count = materialize_with_count(
        filter_not_null(flights, "customer_id", "airport_dst")
        .groupBy("customer_id")
        .agg(collect_set("airport_dst").alias("destinations"))
        .drop("customer_id")
    )
    counts = materialize(cooccurrences(baskets, "destinations"))
    item_counts = counts.filter("item_a = item_b").select("item_a", "baskets")
    pairs = counts.filter(
        f"item_a < item_b AND baskets >= {MIN_SHARED_CUSTOMERS}"
    ).toDF("airport_a", "airport_b", "shared_customers")
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"airport_{side}", f"customers_{side}"),
            f"airport_{side}",
        )
    confidence = col("shared_customers") / col("customers_a")
    return pairs.withColumn("lift", confidence * customer_count / col("customers_b"))

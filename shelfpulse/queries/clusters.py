"""Graph queries over linked products, brands and hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.plans import clusters
from shelfpulse.sources.tables import read_table, read_tables


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product ids by shared offer URLs to identify relistings of the same product."""
    return clusters.product_identities(read_table(spark, data_dir, "product_offers"))


def brand_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster brand spellings from both catalogs and pick a canonical spelling per cluster."""
    offers, listings = read_tables(spark, data_dir, "product_offers", "shop_listings")
    return clusters.brand_spellings(
        offers.select("brand").union(listings.select("brand"))
    )


def hashtag_topic_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from each hashtag to a topic keyword in the co-occurrence graph."""
    return clusters.hashtag_distances(read_table(spark, data_dir, "social_posts"))

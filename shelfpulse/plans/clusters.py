"""Graph-based clustering of product ids, brand spellings and hashtags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.similarity import RATIO
from shelfpulse.functions.text import distinct_hashtags, has_text, normalize_text
from shelfpulse.operators.graph import connected_components, nearest_sources
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.similarity_join import similarity_links
from shelfpulse.plans import catalog
from shelfpulse.session import materialize
from shelfpulse.vocabulary import TOPIC_KEYWORDS

SPELLING_THRESHOLD = 80


def product_identities(offers: DataFrame) -> DataFrame:
    """Cluster product ids that share an offer URL, directly or transitively.

    Each id is linked only to the URL's smallest id, avoiding a pairwise explosion on popular URLs.
    """
    url_counts = materialize(
        catalog.filter_identified_offers(offers).groupBy("product_id", "url").count()
    )
    shared_urls = (
        url_counts.where(has_text("url"))
        .groupBy("url")
        .agg(F.expr("min(product_id) AS first_id"), F.expr("count(*) AS ids"))
        .where("ids > 1")
    )
    edges = lookup_join(url_counts, shared_urls, "url", "inner").select(
        "product_id", "first_id"
    )
    products = url_counts.groupBy("product_id").agg(F.sum("count").alias("count"))
    clustered = _with_cluster(
        products, "product_id", edges, F.expr("sum(count) AS cluster_offers")
    )
    return clustered.select(
        "product_id", "cluster_id", "cluster_size", "cluster_offers"
    )


def brand_spellings(
    brands: DataFrame, threshold: float = SPELLING_THRESHOLD
) -> DataFrame:
    """Cluster similar ``brand`` spellings and use the most frequent as the canonical form."""
    brand_counts = brands.groupBy(normalize_text("brand").alias("brand")).agg(
        F.expr("count(*) AS row_count")
    )
    brand_counts = materialize(brand_counts).where("brand != ''")
    edges = similarity_links(brand_counts.select("brand"), RATIO, threshold)
    standard_brand = F.expr("min_by(brand, (-row_count, brand)) AS standard_brand")
    clustered = _with_cluster(brand_counts, "brand", edges, standard_brand)
    return clustered.select("brand", "row_count", "standard_brand", "cluster_size")


def hashtag_distances(
    posts: DataFrame, keywords: Iterable[str] = TOPIC_KEYWORDS
) -> DataFrame:
    """Compute each hashtag's hop count to the nearest topic keyword in the co-occurrence graph."""
    nearest = nearest_sources(
        posts.select(distinct_hashtags("hashtags").alias("tags")), keywords
    )
    return nearest.selectExpr("node AS tag", "distance", "source AS nearest_keyword")


def _with_cluster(
    nodes: DataFrame, key: str, edges: DataFrame, agg_expr: Column
) -> DataFrame:
    """Add ``cluster_id``, ``cluster_size`` and the per-cluster ``agg_expr`` to each node."""
    labelled = lookup_join(
        nodes, connected_components(edges).toDF(key, "cluster_id"), key
    )
    labelled = materialize(
        labelled.withColumn("cluster_id", F.coalesce("cluster_id", key))
    )
    totals = labelled.groupBy("cluster_id").agg(
        F.expr("count(*) AS cluster_size"), agg_expr
    )
    return lookup_join(labelled, totals, "cluster_id")

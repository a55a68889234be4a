"""Queries that link posts and listings to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators.similarity_join import Matcher, best_matches, likely_matches
from shelfpulse.plans import linking
from shelfpulse.plans.posts import filter_on_topic
from shelfpulse.session import materialize
from shelfpulse.sources.tables import read_tables


def join_image_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join on-topic posts to their image matches."""
    posts, matches = read_tables(spark, data_dir, "social_posts", "image_matches")
    joined = linking.with_image_matches(filter_on_topic(posts), matches, among=posts)
    return joined.select("row_id", "post_id", "image_id", "product_id", "score")


def score_image_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each post's text matches its image-linked products."""
    posts, *other_tables = read_tables(
        spark, data_dir, "social_posts", "product_offers", "image_matches"
    )
    return linking.image_link_scores(filter_on_topic(posts), *other_tables, among=posts)


def fuzzy_match_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each on-topic post to the catalog product with the most similar text."""
    return _match_posts_by_text(spark, data_dir, best_matches)


def approx_text_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``fuzzy_match_product`` by blocking on each offer's rare tokens.

    Every returned match is valid, but a few posts miss their best match and get a weaker one.
    """
    return _match_posts_by_text(spark, data_dir, likely_matches)


def link_posts_to_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link on-topic posts to products by image, falling back to text matching."""
    posts, *other_tables = read_tables(
        spark, data_dir, "social_posts", "product_offers", "image_matches"
    )
    topic_posts = filter_on_topic(posts).select(
        "row_id", "post_id", "image_id", "text_blob"
    )
    links = linking.link_posts(topic_posts, *other_tables, among=posts)
    return links.select("row_id", "post_id", "product_id", "text_match_score")


def fuzzy_lookup_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each shop listing's brand to the closest catalog brand, tolerating misspellings."""
    listings, offers = read_tables(spark, data_dir, "shop_listings", "product_offers")
    matched = linking.with_catalog_brand(listings, offers)
    return matched.select("row_id", "brand", "matched_brand", "score")


def infer_brand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each post's catalog brand and model by full-text similarity, and add its category."""
    posts, offers = read_tables(spark, data_dir, "social_posts", "product_offers")
    return linking.inferred_brands_and_models(posts, offers)


def match_listings_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop listing's best-matching product, with both prices for comparison."""
    listings, offers = read_tables(spark, data_dir, "shop_listings", "product_offers")
    return linking.matched_listings(listings, offers)


def _match_posts_by_text(
    spark: SparkSession, data_dir: str, matcher: Matcher
) -> DataFrame:
    posts, offers = read_tables(spark, data_dir, "social_posts", "product_offers")
    topic_posts = materialize(filter_on_topic(posts).select("row_id", "text_blob"))
    matched = linking.with_text_match(topic_posts, offers, matcher=matcher)
    return matched.select("row_id", "product_id", "score")

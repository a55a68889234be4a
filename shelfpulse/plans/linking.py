"""Link posts and shop listings to catalog products by image match or text similarity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.coerce import to_number
from shelfpulse.functions.keywords import categorize_by_word
from shelfpulse.functions.similarity import RATIO, TOKEN_SET, WEIGHTED, similarity
from shelfpulse.functions.text import token_set
from shelfpulse.operators.aggregates import first_per_key
from shelfpulse.operators.joins import lookup_join, salted_join
from shelfpulse.operators.key_sketch import KeySketch
from shelfpulse.operators.similarity_join import (
    Candidates,
    DistinctTexts,
    Matcher,
    best_matches,
    best_matches_by_overlap,
    store_candidates,
    with_best_match,
)
from shelfpulse.plans import catalog
from shelfpulse.plans.posts import with_text_blob
from shelfpulse.session import materialize, run_concurrently

# Minimum similarity score for each match type.
PRODUCT_THRESHOLD = 70
LISTING_THRESHOLD = 75
VALUE_THRESHOLD = 75
BRAND_THRESHOLD = 80
MODEL_THRESHOLD = 75

SkewSource = DataFrame | KeySketch | None


def join_by_image(
    posts: DataFrame,
    image_lookup: DataFrame,
    how: str = "left",
    among: SkewSource = None,
) -> DataFrame:
    """Join on ``image_id``, salting hot keys to spread their posts across tasks.

    Pass an ``image_id`` sketch as ``among`` if available. Otherwise, if ``posts`` was filtered
    by text, pass the unfiltered table so that skew detection scans only one column.
    """
    salt_columns = [
        name for name in ("row_id", "post_id") if name in posts.columns
    ] or ["*"]
    return salted_join(posts, image_lookup, ["image_id"], salt_columns, how, among)


def with_image_matches(
    posts: DataFrame, matches: DataFrame | None, among: SkewSource = None
) -> DataFrame:
    """Left join posts to all their image matches; unmatched posts get a null ``product_id``.

    On a column name collision, the column from ``matches`` gets an ``_img`` suffix.
    For ``among``, see ``join_by_image``.
    """
    posts = posts.drop("product_id")
    if matches is None:
        return posts.withColumn("product_id", F.lit(None).cast("string"))
    renames = {name: f"{name}_img" for name in posts.columns if name != "image_id"}
    return join_by_image(posts, matches.withColumnsRenamed(renames), among=among)


def image_products(matches: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(image_id, product_id)`` pairs."""
    return matches.select("image_id", "product_id").dropna().distinct()


def with_image_flag(
    posts: DataFrame, matches: DataFrame, among: SkewSource = None
) -> DataFrame:
    """Add ``shows_product``, true if the post's image matches any product, without fan-out."""
    images = matches.where("product_id IS NOT NULL").selectExpr(
        "image_id", "true AS shows_product"
    )
    return join_by_image(posts, images.distinct(), among=among).fillna(
        {"shows_product": False}
    )


def best_image_products(matches: DataFrame) -> DataFrame:
    """Return each image's top-scoring product, with null scores last and ties to the lowest id."""
    valid_matches = matches.select("image_id", "product_id", "score").dropna(
        subset=["image_id", "product_id"]
    )
    # NaN sorts after every number, so null scores rank last.
    sort_key = "coalesce(0 - score, double('NaN'))"
    return first_per_key(valid_matches, ["image_id"], sort_key, "product_id").drop(
        "score"
    )


def with_text_match(
    posts: DataFrame,
    offers: DataFrame,
    threshold: float = PRODUCT_THRESHOLD,
    matcher: Matcher = best_matches,
) -> DataFrame:
    """Add the ``product_id`` that best matches ``text_blob`` and its truncated ``score``.

    Below the threshold they are null and 0. ``posts`` is read twice, so materialize it first.
    """
    return _with_product_match(posts, _product_texts(offers), threshold, matcher)


def _product_texts(offers: DataFrame) -> DataFrame:
    text = catalog.search_blob().alias("text")
    return catalog.filter_identified_offers(offers).select(text, "row_id", "product_id")


def _with_product_match(
    posts: DataFrame, candidates: Candidates, threshold: float, matcher: Matcher
) -> DataFrame:
    matched = with_best_match(
        posts, "text_blob", candidates, WEIGHTED, threshold, matcher
    )
    return matched.withColumn("score", F.col("score").cast("int"))


def link_posts(
    posts: DataFrame,
    offers: DataFrame,
    matches: DataFrame | None,
    threshold: float = PRODUCT_THRESHOLD,
    matcher: Matcher = best_matches,
    among: SkewSource = None,
) -> DataFrame:
    """Link posts to products by image match, falling back to text similarity.

    ``text_match_score`` is null for image links and 0 for unmatched rows. All columns of
    ``posts`` are carried through, so select only the required ones first. For ``among``, see
    ``join_by_image``.
    """
    image_links, candidates = run_concurrently(
        posts.sparkSession,
        partial(store_image_links, posts, matches, among),
        partial(store_product_texts, offers),
    )
    return link_unmatched_by_text(image_links, candidates, threshold, matcher)


def store_image_links(
    posts: DataFrame, matches: DataFrame | None, among: SkewSource
) -> DataFrame:
    """Materialize image links for ``link_posts``, keeping ``text_blob`` only on unmatched rows."""
    joined = with_image_matches(posts, matches, among).drop("score", "image_id")
    unmatched_text = F.expr("if(product_id IS NULL, text_blob, NULL)")
    return materialize(joined.withColumn("text_blob", unmatched_text))


def store_product_texts(offers: DataFrame) -> DistinctTexts:
    """Materialize catalog match candidates for ``link_posts``, independently of any posts."""
    return store_candidates(_product_texts(offers), WEIGHTED)


def link_unmatched_by_text(
    image_links: DataFrame,
    candidates: DistinctTexts,
    threshold: float,
    matcher: Matcher,
) -> DataFrame:
    """Apply the text fallback of ``link_posts`` to materialized image links and candidates."""
    unmatched = image_links.where("product_id IS NULL").drop("product_id")
    text_links = _with_product_match(unmatched, candidates, threshold, matcher)
    links = image_links.where("product_id IS NOT NULL").unionByName(
        text_links, allowMissingColumns=True
    )
    return links.drop("text_blob").withColumnRenamed("score", "text_match_score")


def image_link_scores(
    posts: DataFrame, offers: DataFrame, matches: DataFrame, among: SkewSource = None
) -> DataFrame:
    """Score the text similarity between each post and each catalog product linked to its image."""
    descriptions = catalog.first_offers(offers, *catalog.DESCRIPTION_COLUMNS)
    descriptions = descriptions.select(
        "product_id", catalog.search_blob().alias("search_blob")
    )
    image_lookup = lookup_join(
        image_products(matches), descriptions, "product_id", "inner"
    )
    # Scoring costs far more than a shuffle, so repartition first to remove skew on image_id.
    pairs = join_by_image(posts, image_lookup, "inner", among).repartition(
        "row_id", "product_id"
    )
    return pairs.select(
        "row_id",
        "product_id",
        similarity("text_blob", "search_blob").alias("text_score"),
    )


def closest_values(
    texts: DataFrame, offers: DataFrame, field: str, threshold: float = VALUE_THRESHOLD
) -> DataFrame:
    """Return the closest catalog field ``value`` and integer ``score`` per distinct ``text``."""
    candidates = offers.selectExpr(f"{field} AS text", "row_id", f"{field} AS value")
    matched = best_matches(texts, candidates, RATIO, threshold)
    return matched.selectExpr("text", "value", "int(score) AS score")


def with_catalog_brand(
    listings: DataFrame, offers: DataFrame, threshold: float = VALUE_THRESHOLD
) -> DataFrame:
    """Add ``matched_brand`` by fuzzy matching each listing's brand against the catalog."""
    brand_matches = closest_values(listings.select("brand"), offers, "brand", threshold)
    brand_matches = brand_matches.toDF("brand", "matched_brand", "score")
    return lookup_join(listings, brand_matches, "brand").fillna({"score": 0})


def inferred_brands_and_models(
    posts: DataFrame,
    offers: DataFrame,
    brand_threshold: float = BRAND_THRESHOLD,
    model_threshold: float = MODEL_THRESHOLD,
) -> DataFrame:
    """Infer brand and model by fuzzy matching each post's full text, and category by keyword.

    Most posts are too long to reach the similarity threshold, so they skip matching and joins.
    """
    max_length = offers.selectExpr(
        "max(greatest(length(brand), length(model)))"
    ).scalar()
    is_matchable = F.length("text_blob") <= max_length * RATIO.reach(
        min(brand_threshold, model_threshold)
    )
    post_texts = materialize(
        with_text_blob(posts).select(
            "row_id",
            F.when(is_matchable, F.col("text_blob")).alias("text"),
            categorize_by_word("text_blob").alias("product_category"),
        )
    )
    inferred = post_texts.where("text IS NOT NULL")
    added_columns = []
    for field, threshold in (("brand", brand_threshold), ("model", model_threshold)):
        match_columns = [f"inferred_{field}", f"inferred_{field}_score"]
        field_matches = closest_values(
            post_texts.select("text"), offers, field, threshold
        )
        inferred = lookup_join(
            inferred, field_matches.toDF("text", *match_columns), "text"
        )
        added_columns += match_columns
    inferred = inferred.unionByName(
        post_texts.where("text IS NULL"), allowMissingColumns=True
    )
    return inferred.fillna(0, added_columns).select(
        "row_id", *added_columns, "product_category"
    )


def matched_listings(
    listings: DataFrame, offers: DataFrame, threshold: float = LISTING_THRESHOLD
) -> DataFrame:
    """Return each listing's price, best product match and catalog median in the same currency."""
    text = token_set(F.lower(F.concat_ws(" ", *catalog.DESCRIPTION_COLUMNS))).alias(
        "text"
    )
    candidates = catalog.filter_identified_offers(offers).select(
        text, "row_id", "product_id"
    )
    projected = listings.select(
        "row_id", text, "currency", to_number("price").alias("price")
    )
    matched = with_best_match(
        projected, "text", candidates, TOKEN_SET, threshold, best_matches_by_overlap
    )
    enriched = lookup_join(
        matched, catalog.medians_by_currency(offers), ["product_id", "currency"]
    )
    return enriched.select("row_id", "product_id", "score", "price", "catalog_median")

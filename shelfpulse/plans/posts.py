"""Per-post transformations: cleaning, topic filtering, and category, brand and model extraction."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse import vocabulary
from shelfpulse.functions import keywords as rules
from shelfpulse.functions.coerce import to_count, to_instant
from shelfpulse.functions.text import (
    detect_model,
    extract_hashtags,
    has_text,
    normalize_text,
    product_key,
)
from shelfpulse.operators.columns import compute_once
from shelfpulse.operators.containment import with_contained_terms
from shelfpulse.operators.joins import lookup_join, salted_join
from shelfpulse.session import materialize_as_parquet

# Keyword lists up to this size are compiled into the filter; longer ones use with_contained_terms.
MAX_COMPILED_KEYWORDS = 200

Keywords = Iterable[str | None] | DataFrame | None


@dataclass(frozen=True)
class Market:
    """Vocabulary used to classify posts for the trend report. Defaults to baby products.

    ``categories`` maps category names to substrings, in priority order. It may also be a DataFrame
    of any size with ``category`` and ``keyword`` columns, in which case categories are prioritized
    by name. Attributes are matched as whole tokens or as substrings of the lowercased text.
    """

    categories: rules.Categories | DataFrame = field(
        default_factory=vocabulary.SUBSTRING_CATEGORIES.copy
    )
    attribute_tokens: Sequence[str] = vocabulary.COLOURS + vocabulary.MATERIALS
    attribute_substrings: Sequence[str] = vocabulary.SIZES


def cast_columns(posts: DataFrame) -> DataFrame:
    """Cast ``likes`` and ``comments`` to counts and ``posted_at`` to a timestamp, if needed."""
    parsers = {"likes": to_count, "comments": to_count, "posted_at": to_instant}
    to_cast = [
        name for name, dtype in posts.dtypes if name in parsers and dtype != "timestamp"
    ]
    return posts.withColumns({name: parsers[name](name) for name in to_cast})


def clean(posts: DataFrame) -> DataFrame:
    """Cast columns, normalize ``caption`` and ``hashtags``, and combine both into ``text_blob``."""
    normalized = {name: normalize_text(name) for name in ("caption", "hashtags")}
    text_blob = F.trim(F.concat_ws(" ", "caption", "hashtags"))
    return (
        cast_columns(posts).withColumns(normalized).withColumn("text_blob", text_blob)
    )


def with_text_blob(posts: DataFrame) -> DataFrame:
    """Add the same ``text_blob`` column as ``clean``, leaving the other columns unchanged."""
    return compute_once(
        posts, "text_blob", normalize_text(F.concat_ws(" ", "caption", "hashtags"))
    )


def is_on_topic() -> Column:
    """Return whether ``text_blob`` contains any of the default topic keywords."""
    return rules.contains_any_word("text_blob", vocabulary.TOPIC_KEYWORDS)


def filter_on_topic(posts: DataFrame, keywords: Keywords = None) -> DataFrame:
    """Return the posts that contain a topic keyword as a whole word, with ``text_blob`` added.

    ``keywords`` is a list or a single-column DataFrame. Its non-blank entries, if any, replace
    the default keywords.
    """
    if not isinstance(keywords, DataFrame):
        custom_words = [
            word.lower() for word in keywords or () if word and not word.isspace()
        ]
        if len(custom_words) <= MAX_COMPILED_KEYWORDS:
            words = custom_words or vocabulary.TOPIC_KEYWORDS
            return with_text_blob(posts).where(
                rules.contains_any_word("text_blob", words)
            )
        keywords = posts.sparkSession.createDataFrame(zip(custom_words), "term string")
    terms = keywords.toDF("term").where(has_text("term")).select(F.lower("term"))
    if terms.isEmpty():
        return filter_on_topic(posts)
    with_hits = with_contained_terms(with_text_blob(posts), "text_blob", terms, "_hits")
    has_whole_word = F.exists(
        "_hits", lambda hit: rules.contains_word("text_blob", hit)
    )
    return with_hits.where(has_whole_word).drop("_hits")


def get_market_keywords(market_keywords: DataFrame, market: str) -> DataFrame:
    """Return one market's keywords, for use in place of the default topic keywords."""
    return market_keywords.where(F.col("market") == market).select("keyword")


def markets_as_categories(market_keywords: DataFrame) -> DataFrame:
    """Return non-null markets with their lowercased keywords, for use as ``Market.categories``."""
    valid_keywords = market_keywords.where(
        F.col("market").isNotNull() & has_text("keyword")
    )
    return valid_keywords.selectExpr(
        "market AS category", "lower(keyword) AS keyword"
    ).distinct()


def match_market_keywords(posts: DataFrame, market_keywords: DataFrame) -> DataFrame:
    """Return the whole-word keyword matches for each market and post.

    All markets are matched in a single pass over the text, regardless of the number of keywords.
    """
    keywords = markets_as_categories(market_keywords).withColumnRenamed(
        "category", "market"
    )
    with_hits = with_contained_terms(
        with_text_blob(posts), "text_blob", keywords.select("keyword"), "hits"
    )
    hits = with_hits.select(
        "row_id", "text_blob", F.explode_outer("hits").alias("keyword")
    )
    whole_word_hits = hits.where(rules.contains_word("text_blob", "keyword"))
    return (
        lookup_join(whole_word_hits, keywords, "keyword", "inner")
        .groupBy("market", "row_id")
        .agg(F.sort_array(F.collect_list("keyword")).alias("keywords"))
    )


def annotate(posts: DataFrame, market: Market = Market()) -> DataFrame:
    """Add ``caption_clean``, ``hashtags_list``, their combined ``signal_text`` and ``attributes``.

    Hashtags keep their case in the signal text so that models can be detected in them.
    """
    text_columns = {
        "caption_clean": normalize_text("caption"),
        "hashtags_list": extract_hashtags("hashtags"),
    }
    tokens = [token.lower() for token in market.attribute_tokens]
    substrings = [substring.lower() for substring in market.attribute_substrings]
    return (
        posts.withColumns(text_columns)
        .withColumn("signal_text", F.concat_ws(" ", "caption_clean", "hashtags_list"))
        .withColumn("attributes", F.lower("signal_text"))
        .withColumn(
            "attributes", rules.extract_attributes("attributes", tokens, substrings)
        )
    )


def categorize(posts: DataFrame, market: Market = Market()) -> DataFrame:
    """Annotate posts and assign ``product_category`` by loose substring matching."""
    annotated = annotate(posts, market)
    categories = market.categories
    if not isinstance(categories, DataFrame):
        category = rules.categorize_by_substring("signal_text", categories)
        return annotated.withColumn("product_category", category)
    matched = with_contained_terms(
        annotated, "signal_text", categories.select("keyword"), "_hits"
    )
    matched = materialize_as_parquet(matched.drop("product_category"), "category-hits")
    hits = matched.select("_hits").distinct().withColumn("keyword", F.explode("_hits"))
    category_by_hits = (
        lookup_join(hits, categories, "keyword")
        .groupBy("_hits")
        .agg(F.min("category").alias("product_category"))
    )
    categorized = salted_join(
        matched, category_by_hits, ["_hits"], ["signal_text"]
    ).drop("_hits")
    return categorized.fillna({"product_category": vocabulary.UNKNOWN})


def with_brand(annotated: DataFrame, offers: DataFrame) -> DataFrame:
    """Add ``brand``: the longest normalized catalog brand found in the signal text, or null."""
    brands = offers.select(normalize_text("brand"))
    with_hits = with_contained_terms(annotated, "signal_text", brands, "brand")
    return with_hits.withColumn("brand", F.get("brand", 0))


def product_signals(
    posts: DataFrame, offers: DataFrame, market: Market = Market()
) -> DataFrame:
    """Return typed posts with their category, brand and model, and a composite key of the three."""
    signals = with_brand(categorize(posts, market), offers).withColumns(
        {
            "brand": F.coalesce("brand", F.lit(vocabulary.UNKNOWN)),
            "model": detect_model("signal_text"),
        }
    )
    return cast_columns(signals).withColumn(
        "product_key", product_key("product_category", "brand", "model")
    )

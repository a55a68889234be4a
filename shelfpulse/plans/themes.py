"""Discover themes in posts that have no recognized category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.keywords import categorize_by_word
from shelfpulse.functions.text import words
from shelfpulse.operators.aggregates import first_per_key
from shelfpulse.operators.joins import salted_join
from shelfpulse.operators.ranking import top_rows, with_row_number
from shelfpulse.plans.posts import categorize, is_on_topic, cast_columns, with_text_blob
from shelfpulse.session import materialize
from shelfpulse.vocabulary import UNKNOWN

# Minimum weight of a representative word, as a fraction of the highest weight in its theme.
MIN_REPRESENTATIVE_WEIGHT = 0.05


def discover_themes(
    posts: DataFrame,
    max_words: int = 6,
    min_word_posts: int = 3,
    min_word_lift: float = 0.5,
    iterations: int = 2,
) -> DataFrame:
    """Cluster the posts that neither category rule recognizes, and summarize each theme.

    A word is distinctive if it occurs in at least ``min_word_posts`` such posts and lowers a post's
    probability of being recognized by at least the fraction ``min_word_lift``, which excludes stop
    words. All distinctive words are used, however rare, and the number of themes is data-driven.

    Each post is seeded with its most frequent distinctive word. Label propagation then runs for
    ``iterations`` rounds: words take the most common theme of their posts, and posts are reassigned
    by a weighted vote of their words. A word spread over many themes has a low weight, and
    represents at most one theme.

    Themes are numbered by size, and theme 0 holds the posts with no distinctive word. A large theme
    with a high ``on_topic_share`` is probably a product category missing from the vocabulary.
    """
    unrecognized = (F.col("product_category") == UNKNOWN) & categorize_by_word(
        "text_blob"
    ).isNull()
    tokenized = materialize(
        cast_columns(with_text_blob(categorize(posts))).select(
            "row_id",
            "likes",
            F.array_distinct(words("text_blob")).alias("words"),
            is_on_topic().alias("on_topic"),
            unrecognized.alias("unrecognized"),
        )
    )
    tokens = _extract_distinctive_words(tokenized, min_word_posts, min_word_lift)
    labels = first_per_key(tokens, ["row_id"], "-posts", "word").selectExpr(
        "row_id", "word AS seed"
    )
    for _ in range(iterations):
        votes = salted_join(
            tokens, _assign_word_themes(tokens, labels), ["word"], ["row_id"]
        )
        theme_scores = votes.groupBy("row_id", "seed").agg(
            F.sum("weight").alias("weight")
        )
        labels = first_per_key(theme_scores, ["row_id"], "-weight", "seed")
        labels = materialize(labels.select("row_id", "seed"))

    top_words = (
        top_rows(
            _assign_word_themes(tokens, labels),
            [F.desc("weight"), "word"],
            max_words,
            ["seed"],
        )
        .selectExpr("*", "max(weight) OVER (PARTITION BY seed) AS highest")
        .where(f"weight >= highest * {MIN_REPRESENTATIVE_WEIGHT}")
        .groupBy("seed")
        .agg(F.expr("sort_array(collect_list((rank, word))).word AS typical_words"))
    )
    stats = (
        tokenized.where("unrecognized")
        .join(labels, "row_id", "left")
        .groupBy("seed")
        .agg(
            F.expr("count(*) AS post_rows"),
            F.expr("count_if(on_topic) / count(*) AS on_topic_share"),
            F.expr("percentile_approx(likes, 0.5) AS typical_likes"),
            F.expr("min(row_id) AS example_row_id"),
        )
    )
    by_size = [F.isnull("seed"), F.desc("post_rows"), "seed"]
    return with_row_number(
        materialize(stats.join(top_words, "seed", "left")), by_size
    ).selectExpr(
        "int(if(seed IS NULL, 0, position)) AS theme",
        *stats.drop("seed").columns,
        "coalesce(typical_words, array()) AS typical_words",
    )


def _extract_distinctive_words(
    tokenized: DataFrame, min_posts: int, min_lift: float
) -> DataFrame:
    """Return each unrecognized post's distinctive words; ``posts`` counts such posts per word."""
    tokens = tokenized.selectExpr("row_id", "unrecognized", "explode(words) AS word")
    counts = tokens.groupBy("word").agg(
        F.expr("count_if(unrecognized) AS posts"), F.expr("count(*) AS all_posts")
    )
    recognized_share = (
        tokenized.selectExpr("avg(int(NOT unrecognized))").first()[0] or 0
    )
    min_share = 1 - recognized_share * (1 - min_lift)
    distinctive = counts.where(
        f"posts >= greatest({min_posts}, {min_share} * all_posts)"
    )
    matched = salted_join(
        tokens.where("unrecognized"), distinctive, ["word"], ["row_id"], "inner"
    )
    return materialize(matched.select("row_id", "word", "posts"))


def _assign_word_themes(tokens: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each word its most common theme, weighted by its count and share of posts there."""
    counts = tokens.join(labels, "row_id").groupBy("word", "seed", "posts").count()
    return first_per_key(counts, ["word"], "-count", "seed").selectExpr(
        "word",
        "seed",
        "bigint(1000 * count * pow(count / posts, 2)) AS weight",
    )

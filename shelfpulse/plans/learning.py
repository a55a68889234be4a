"""Models trained on linked posts and the catalog to predict categories, products and likes."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.coerce import to_number
from shelfpulse.functions.dates import as_utc, to_utc_date
from shelfpulse.functions.text import normalize_text, words
from shelfpulse.operators.aggregates import first_per_key
from shelfpulse.operators.joins import lookup_join, salted_join
from shelfpulse.operators.word_votes import fit_word_votes, predict
from shelfpulse.plans import catalog, linking
from shelfpulse.plans.posts import filter_on_topic, cast_columns
from shelfpulse.session import materialize

# One in every N posts is held out from training to evaluate accuracy.
HOLDOUT_MODULUS = 5

TRAITS = ("brand", "category", "model")
# Predicted attributes that a product must match at each fallback level, in priority order.
FALLBACK_LEVELS = (
    TRAITS,
    ("brand", "category"),
    ("category", "model"),
    ("category",),
    ("brand",),
)

# Number of hash buckets for text tokens and context features.
LIKES_FEATURES = 1 << 18
# L2 regularization strength, expressed as a pseudo-count of zero-effect posts per feature.
LIKES_SHRINKAGE = 20


def post_categories(
    posts: DataFrame, offers: DataFrame, matches: DataFrame
) -> DataFrame:
    """Predict the category of holdout posts from their text, using image links as labels."""
    categories = catalog.first_offers(offers, "category").select(
        "product_id", _normalize_label("category")
    )
    labelled = _with_image_product(posts, matches, categories)
    model = fit_word_votes(labelled.where(~_is_holdout()), ["category"])
    holdout = labelled.where(_is_holdout()).selectExpr(
        "row_id", "category AS label", "words"
    )
    return predict(holdout, model, ["category"])


def post_products(posts: DataFrame, offers: DataFrame, matches: DataFrame) -> DataFrame:
    """Predict the product of on-topic holdout posts from their text.

    Most products have too few posts to be their own class. Instead, predict brand, category and
    model, then choose the matching product with the most image-linked training posts.
    """
    descriptions = catalog.first_offers(offers, *catalog.DESCRIPTION_COLUMNS)
    traits = [_normalize_label(trait) for trait in TRAITS]
    products = materialize(
        descriptions.select(
            "product_id", _tokenize_columns(*catalog.DESCRIPTION_COLUMNS), *traits
        )
    )
    labelled = materialize(
        _with_image_product(filter_on_topic(posts), matches, products.drop("words"))
    )
    train = (
        catalog.filter_identified_offers(labelled)
        .where(~_is_holdout())
        .drop("row_id")
        .unionByName(products)
    )
    holdout = labelled.where(_is_holdout()).selectExpr(
        "row_id", "product_id AS label", "words"
    )
    predictions = predict(holdout, fit_word_votes(train, TRAITS), TRAITS)

    product_counts = train.groupBy("product_id", *TRAITS).count()
    most_common_id = product_counts.selectExpr(
        "min_by(product_id, (-count, product_id))"
    ).first()[0]
    product_profiles = product_counts.select("*", _explode_fallback_profiles())
    top_products = first_per_key(product_profiles, ["profile"], "-count", "product_id")
    post_profiles = materialize(predictions).select(
        "row_id", "label", _explode_fallback_profiles("predicted_")
    )
    best_match = F.expr(
        "min_by(product_id, level) FILTER (WHERE product_id IS NOT NULL)"
    )
    return (
        salted_join(
            post_profiles,
            top_products.select("profile", "product_id"),
            ["profile"],
            ["row_id"],
        )
        .groupBy("row_id", "label")
        .agg(
            F.coalesce(best_match, F.lit(most_common_id)).alias("predicted_product_id")
        )
    )


def listing_categories(listings: DataFrame, offers: DataFrame) -> DataFrame:
    """Predict listing categories with a model trained on the catalog and impute missing ones."""
    tokens = _tokenize_columns("product_name", "brand", "model")
    model = fit_word_votes(
        offers.select(tokens, _normalize_label("category")), ["category"]
    )
    predictions = predict(
        listings.select("row_id", _normalize_label("category"), tokens),
        model,
        ["category"],
    )
    return predictions.withColumn(
        "filled_category", F.coalesce("category", "predicted_category")
    )


def expected_likes(posts: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit a ridge regression of log likes on posts before ``cutoff`` and predict the rest."""
    context_features = F.array(
        F.concat(F.lit("platform:"), normalize_text("platform")),
        F.concat(F.lit("weekday:"), F.weekday(to_utc_date("posted_at"))),
        F.expr("concat('hours:', pmod(unix_seconds(posted_at), 86400) DIV 14400)"),
    )
    examples = materialize(
        cast_columns(posts.where(to_number("likes") >= 0)).select(
            "row_id",
            F.log1p("likes").alias("log_likes"),
            F.concat(_tokenize_columns("caption", "hashtags"), context_features).alias(
                "evidence"
            ),
            (F.col("posted_at") < as_utc(cutoff)).alias("past"),
        )
    )
    train = examples.where("past")
    holdout = examples.where("NOT past")
    if train_count := train.count():
        hashing_tf = HashingTF(
            inputCol="evidence",
            outputCol="features",
            numFeatures=LIKES_FEATURES,
            binary=True,
        )
        regression = LinearRegression(
            labelCol="log_likes",
            regParam=LIKES_SHRINKAGE / train_count,
            standardization=False,
            tol=1e-4,
        )
        holdout = (
            Pipeline(stages=[hashing_tf, regression]).fit(train).transform(holdout)
        )
    else:
        holdout = holdout.withColumn("prediction", F.lit(None).cast("double"))
    return holdout.selectExpr(
        "row_id", "log_likes", "prediction AS predicted_log_likes"
    )


def _with_image_product(
    posts: DataFrame, matches: DataFrame, products: DataFrame
) -> DataFrame:
    """Tokenize each post and join the ``products`` row for its best image match."""
    image_products = lookup_join(
        linking.best_image_products(matches), products, "product_id", "inner"
    )
    return linking.join_by_image(posts, image_products).select(
        "row_id", _tokenize_columns("caption", "hashtags"), *products.columns
    )


def _explode_fallback_profiles(prefix: str = "") -> Column:
    """Explode to one row per fallback ``level``, with its attributes as a ``profile`` join key."""
    profiles = [
        f"to_json(array('{level}'{''.join(f', {prefix}{trait}' for trait in traits)}))"
        for level, traits in enumerate(FALLBACK_LEVELS)
    ]
    return F.expr(f"posexplode(array({', '.join(profiles)})) AS (level, profile)")


def _is_holdout() -> Column:
    return F.col("row_id") % HOLDOUT_MODULUS == 0


def _tokenize_columns(*columns: str) -> Column:
    return words(F.concat_ws(" ", *columns)).alias("words")


def _normalize_label(column: str) -> Column:
    return F.nullif(normalize_text(column), F.lit("")).alias(column)

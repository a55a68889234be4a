"""Updates text links incrementally and rebuilds the mart as the catalog changes."""

from __future__ import annotations

from datetime import datetime
from math import inf, nextafter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.similarity import WEIGHTED
from shelfpulse.operators.aggregates import first_per_key, last_per_key
from shelfpulse.operators.joins import lookup_join, salted_join
from shelfpulse.operators.key_sketch import KeySketch
from shelfpulse.operators.similarity_join import best_matches
from shelfpulse.plans import catalog, linking, mart
from shelfpulse.plans.posts import Keywords, filter_on_topic, cast_columns
from shelfpulse.session import materialize, materialize_with_metrics
from shelfpulse.sources.store import Store, Table

CATALOG = Table(
    "catalog", lambda offers: last_per_key(offers, ["url"], "exported_at", "row_id")
)
POST_LINKS = Table("post_links")
MART = Table("mart")

_TEXT_LINKS = Table("text_links")

_LINK_CHANGE_SQL = """
    CASE WHEN old_product_id <=> product_id THEN 'same'
         WHEN old_product_id IS NULL THEN 'gained'
         WHEN product_id IS NULL THEN 'lost'
         ELSE 'moved' END AS link_change
"""


class PreparedPosts(NamedTuple):
    """The on-topic ``rows`` with their image links, and a key sketch of the unlinked ``texts``."""

    rows: DataFrame
    texts: KeySketch


def prepare_posts(
    posts: DataFrame, matches: DataFrame, keywords: Keywords = None
) -> PreparedPosts:
    """Preprocess posts for ``apply_catalog_load``; the result can be reused across loads."""
    on_topic = cast_columns(filter_on_topic(posts, keywords))
    projected = on_topic.selectExpr(
        "row_id", "image_id", "text_blob AS text", *mart.POST_FACT_COLUMNS
    )
    joined = linking.with_image_matches(
        projected, mart.counted_matches(matches), among=posts
    )
    is_unlinked = F.isnull("product_id")
    rows, metrics = materialize_with_metrics(
        joined.drop("image_id").withColumn("text", F.when(is_unlinked, F.col("text"))),
        texts=KeySketch.metric("text", where=is_unlinked),
    )
    return PreparedPosts(rows, KeySketch.from_metric(metrics["texts"]))


def apply_catalog_load(
    store_path: str,
    load: str,
    offers: DataFrame,
    posts: DataFrame | PreparedPosts,
    matches: DataFrame | None,
    as_of: datetime,
    keywords: Keywords = None,
) -> DataFrame:
    """Upsert ``offers`` into the stored catalog, relink the posts and rebuild the stored mart.

    The catalog keeps the latest row per URL. Returns ``POST_LINKS``: every post without an image
    link, with its product and score before and after this load. The result matches a full
    recompute, and reapplying a load is a no-op. For posts from ``prepare_posts``, ``matches`` and
    ``keywords`` were already applied there and are ignored here.
    """
    store = Store(offers.sparkSession, store_path)
    if store.has_load(load):
        return store.read(POST_LINKS)
    previous_catalog = store.read(CATALOG)
    previous_links = store.read(_TEXT_LINKS)
    store.upsert(CATALOG, offers.where("url IS NOT NULL"))
    current_catalog = store.read(CATALOG)

    if not isinstance(posts, PreparedPosts):
        posts = prepare_posts(posts, matches, keywords)
    unlinked = (
        posts.rows.where("product_id IS NULL").drop("product_id").fillna({"copies": 1})
    )
    texts = unlinked.select("text").distinct()
    text_links = store.replace(
        _TEXT_LINKS,
        _relink_texts(texts, previous_links, previous_catalog, current_catalog),
    )
    linked = salted_join(unlinked, text_links, ["text"], ["row_id"], among=posts.texts)
    linked = materialize(linked.drop("text", "offer"))

    store.replace(
        POST_LINKS,
        linked.selectExpr(
            "row_id",
            "old_product_id",
            "int(zeroifnull(old_score)) AS old_score",
            "product_id",
            "int(zeroifnull(score)) AS score",
            _LINK_CHANGE_SQL,
        ),
    )
    image_links = posts.rows.drop("text")
    links = image_links.unionByName(linked.select(image_links.columns)).where(
        "product_id IS NOT NULL"
    )
    totals = mart.engagement(links, mart.recent_count(as_of))
    store.replace(
        MART, mart.assemble_mart(totals, catalog.product_facts(current_catalog))
    )
    store.commit(load)
    return store.read(POST_LINKS)


def _relink_texts(
    texts: DataFrame,
    previous_links: DataFrame | None,
    previous_catalog: DataFrame | None,
    current_catalog: DataFrame,
) -> DataFrame:
    """Return each text's best ``offer`` in the current catalog, along with its previous link.

    Texts that had no match, or whose matched offer still exists, are compared only with new
    offers. The remaining texts are compared with the full catalog.
    """
    if previous_links is None:
        baseline = texts.selectExpr(
            "*", "string(NULL) AS old_product_id", "double(NULL) AS old_score"
        )
        return baseline.join(_match_best_offers(texts, current_catalog), "text", "left")
    baseline = materialize(_with_previous_links(texts, previous_links, current_catalog))
    new_offers = catalog.filter_identified_offers(
        _get_competing_offers(current_catalog, previous_catalog)
    )
    candidates, metrics = materialize_with_metrics(
        new_offers.select("row_id", "product_id", *catalog.DESCRIPTION_COLUMNS),
        first=F.min("row_id"),
    )
    beats_floor = _beats_shared_word_matches(metrics["first"])
    is_settled = F.col("settled")
    matches = (
        _match_best_offers(
            baseline.where(is_settled & ~beats_floor).select("text"), candidates
        )
        .union(
            _match_offers_above_floor(
                baseline.where(beats_floor).select("text"), candidates
            )
        )
        .union(
            _match_best_offers(
                baseline.where(~is_settled).select("text"), current_catalog
            )
        )
    )
    top_matches = first_per_key(matches, ["text"], "-score", "offer")
    should_replace = "standing IS NULL OR score > old_score OR (score = old_score AND offer < standing)"
    return baseline.join(top_matches, "text", "left").selectExpr(
        "text",
        "old_product_id",
        "old_score",
        f"if({should_replace}, score, old_score) AS score",
        f"if({should_replace}, offer, standing) AS offer",
        f"if({should_replace}, product_id, old_product_id) AS product_id",
    )


def _with_previous_links(
    texts: DataFrame, previous_links: DataFrame, current_catalog: DataFrame
) -> DataFrame:
    """Add each text's previous link, with its offer as ``standing`` if still in the catalog.

    A text is ``settled`` if its offer still exists, or if it was processed before with no match.
    """
    current_offer_ids = current_catalog.selectExpr("row_id AS standing").distinct()
    link_status = lookup_join(
        previous_links, current_offer_ids, F.col("offer") == F.col("standing")
    ).selectExpr(
        "text",
        "product_id AS old_product_id",
        "score AS old_score",
        "standing",
        "offer IS NULL OR standing IS NOT NULL AS settled",
    )
    return texts.join(link_status, "text", "left").fillna({"settled": False})


def _beats_shared_word_matches(min_candidate_row_id: int | None) -> Column:
    """Check whether an existing link outranks all new offers scoring at most the shared-word floor.

    Most links do, so their texts can skip the token-level join with the new offers.
    """
    score = F.col("old_score")
    existing_offer = F.col("standing")
    floor = WEIGHTED.floor.top
    beats_floor = (score > floor) | (
        (score == floor) & (existing_offer < F.lit(min_candidate_row_id))
    )
    return existing_offer.isNotNull() & F.coalesce(beats_floor, F.lit(False))


def _get_competing_offers(
    current_catalog: DataFrame, previous_catalog: DataFrame
) -> DataFrame:
    """Return the new offers that could replace a text's existing link.

    An offer with the same search text as an earlier offer in the previous catalog cannot outrank
    it, so it is excluded.
    """
    search_text = catalog.search_blob().alias("_wording")
    first_row_ids = (
        catalog.filter_identified_offers(previous_catalog)
        .groupBy(search_text)
        .agg(F.min("row_id").alias("_first"))
    )
    new_offers = current_catalog.join(previous_catalog, "row_id", "left_anti").select(
        "*", search_text
    )
    joined = lookup_join(new_offers, first_row_ids, "_wording")
    return joined.where("(_first < row_id) IS NOT TRUE").drop("_wording", "_first")


def _match_best_offers(texts: DataFrame, offers: DataFrame) -> DataFrame:
    return best_matches(
        texts, _prepare_candidates(offers), WEIGHTED, linking.PRODUCT_THRESHOLD
    )


def _match_offers_above_floor(texts: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the ``_match_best_offers`` results that score above the shared-word floor."""
    return best_matches(
        texts, _prepare_candidates(offers), WEIGHTED, nextafter(WEIGHTED.floor.top, inf)
    )


def _prepare_candidates(offers: DataFrame) -> DataFrame:
    return catalog.filter_identified_offers(offers).select(
        catalog.search_blob().alias("text"),
        "row_id",
        F.col("row_id").alias("offer"),
        "product_id",
    )

"""Raw input schemas. Ids, numbers and timestamps remain strings until a plan casts them."""

TABLES = {
    "social_posts": (
        "row_id bigint, post_id string, image_id string, image_url string, caption string, "
        "hashtags string, likes string, comments string, posted_at string, platform string, "
        "exported_at timestamp"
    ),
    "product_offers": (
        "row_id bigint, product_id string, product_name string, brand string, model string, "
        "category string, price string, currency string, url string, rating string, "
        "marketplace string, seller string, exported_at timestamp"
    ),
    "shop_listings": (
        "row_id bigint, product_name string, brand string, model string, category string, "
        "price string, currency string, url string, seller string"
    ),
    "image_matches": "image_id string, product_id string, score double",
    "post_matches": "row_id bigint, post_id string, product_id string",
    "market_keywords": "market string, keyword string",
    "export_files": "file_id bigint, file_name string, dataset string, content string",
    "tax_lookups": "row_id bigint, tax_id string, note string",
    "lookup_workbooks": "file_id bigint, file_name string, content binary",
    "registry_pages": (
        "row_id bigint, request_url string, final_url string, status int, html string, "
        "fetched_at timestamp"
    ),
}

# Required columns for each export dataset; extra columns are allowed.
REQUIRED_COLUMNS = {
    "mart_posts": (
        "post_id",
        "image_id",
        "image_url",
        "caption",
        "hashtags",
        "likes",
        "comments",
        "posted_at",
        "platform",
    ),
    "trend_posts": (
        "post_id",
        "image_url",
        "caption",
        "hashtags",
        "likes",
        "comments",
        "timestamp",
    ),
    "mart_catalog": (
        "product_id",
        "product_name",
        "brand",
        "model",
        "category",
        "price",
        "currency",
        "url",
        "rating",
        "marketplace",
    ),
    "trend_catalog": (
        "product_name",
        "brand",
        "model",
        "category",
        "price",
        "currency",
        "url",
        "seller",
    ),
    "mart_matches": ("image_id", "product_id", "score"),
    "trend_matches": ("post_id", "product_id"),
}
OPTIONAL_COLUMNS = {"trend_catalog": ("product_id", "rating")}
# Required columns that no job uses in its calculations.
UNUSED_COLUMNS = {"image_url", "platform", "marketplace", "seller", "score"}

# Placeholders that export tools write for missing values in CSV files.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

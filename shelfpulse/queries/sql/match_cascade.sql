SELECT product_key, catalog_id, catalog_name, 100::DOUBLE AS score, 'image_match' AS source
FROM resolve_image_match
UNION ALL
SELECT product_key, catalog_id, catalog_name, score, if(score >= 75, 'text_match', 'no_match')
FROM fuzzy_match_token_set ANTI JOIN resolve_image_match USING (product_key)

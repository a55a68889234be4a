SELECT row_id, product_id, price_number AS price, rating_number AS rating,
    trim(regexp_replace(lower(concat_ws(' ', product_name, brand, model, category)),
        '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS search_blob,
    concat_ws(' ', nullif(brand, ''), nullif(model, ''), nullif(product_name, ''),
        nullif(category, '')) AS match_name
FROM typed_offers

WITH RECURSIVE links AS (
    SELECT DISTINCT one.product_id AS member, other.product_id AS neighbour
    FROM product_offers AS one JOIN product_offers AS other USING (url)
    WHERE NOT regexp_full_match(url, '[\t-\r\x1c-\x1f\x85\pZ]*') AND neighbour IS NOT NULL
), reach AS (
    SELECT DISTINCT product_id, product_id AS member FROM product_offers
    UNION
    SELECT product_id, neighbour FROM reach JOIN links USING (member)
)
SELECT reach.product_id, min(member) AS cluster_id, count(DISTINCT member) AS cluster_size,
    count(*) AS cluster_offers
FROM reach JOIN product_offers ON member = product_offers.product_id
GROUP BY reach.product_id

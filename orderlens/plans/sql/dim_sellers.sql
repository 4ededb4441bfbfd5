SELECT seller_id, NULLIF(NULLIF(NULLIF(seller_zip_code_prefix, ''), 'NULL'), 'null') AS seller_zip_code_prefix,
       NULLIF(NULLIF(NULLIF(seller_city, ''), 'NULL'), 'null') AS seller_city,
       NULLIF(NULLIF(NULLIF(seller_state, ''), 'NULL'), 'null') AS seller_state
FROM raw_sellers

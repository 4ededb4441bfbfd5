SELECT i.seller_id, count(*) AS child_rows FROM raw_order_items i
WHERE i.seller_id IS NOT NULL AND i.seller_id NOT IN ('', 'NULL', 'null')
  AND NOT EXISTS (SELECT 1 FROM raw_sellers s WHERE s.seller_id = i.seller_id)
GROUP BY i.seller_id

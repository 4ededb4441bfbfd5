SELECT review_id, count(*) AS occurrences FROM raw_order_reviews
WHERE review_id IS NOT NULL AND review_id NOT IN ('', 'NULL', 'null')
GROUP BY review_id HAVING count(*) > 1

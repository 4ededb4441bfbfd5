-- uses: staged, features
SELECT delivery_status, CAST(min(average_review_score) AS DOUBLE) AS min_score,
       quantile_cont(average_review_score, 0.25) AS q1, quantile_cont(average_review_score, 0.5) AS median,
       quantile_cont(average_review_score, 0.75) AS q3, CAST(max(average_review_score) AS DOUBLE) AS max_score
FROM clean_status GROUP BY delivery_status

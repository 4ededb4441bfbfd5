-- uses: staged
SELECT order_id, count(*) AS total_reviews,
       round(CAST(CAST(avg(review_score) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS average_review_score,
       max(CASE WHEN review_comment_message IS NOT NULL AND trim(review_comment_message, ' ') <> '' THEN 1 ELSE 0 END)
           AS is_comment_written,
       round(CAST(CAST(avg(date_diff('day', CAST(review_creation_date AS DATE), CAST(review_answer_timestamp AS DATE)))
             AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS average_review_response_days
FROM s_reviews GROUP BY order_id

-- uses: staged, features
WITH scored AS (SELECT * FROM features WHERE average_review_score IS NOT NULL),
counts AS (SELECT (SELECT count(*) FROM scored) AS scored_rows,
                  (SELECT count(*) FROM scored) - (SELECT count(*) FROM scored WHERE COLUMNS(*) IS NOT NULL) AS incomplete_rows)
SELECT scored_rows, incomplete_rows,
       CASE WHEN scored_rows > 0 THEN 100.0 * incomplete_rows / scored_rows END AS incomplete_percent
FROM counts

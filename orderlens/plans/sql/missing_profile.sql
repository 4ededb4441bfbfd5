-- uses: staged, features
WITH per_column AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM features)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count),
tot AS (SELECT count(*) AS n FROM features)
SELECT column_name, missing_count, 100.0 * missing_count / n AS missing_percent,
       sum(missing_count) OVER () AS total_missing_cells
FROM per_column, tot WHERE missing_count > 0

WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY start_time DESC, run_id ASC) AS rn
                   FROM model_runs WHERE accuracy IS NOT NULL AND NOT isnan(accuracy)) WHERE rn = 1)
SELECT model, accuracy, weighted_precision AS precision, weighted_recall AS recall, weighted_f1 AS f1_score,
       roc_auc, gini, CAST(row_number() OVER (ORDER BY accuracy DESC NULLS LAST, model ASC) AS INTEGER) AS rank
FROM latest

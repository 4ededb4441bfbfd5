SELECT model, run_id, start_time, accuracy, weighted_precision, weighted_recall, weighted_f1, roc_auc, gini
FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY start_time DESC, run_id ASC) AS rn
      FROM model_runs WHERE accuracy IS NOT NULL AND NOT isnan(accuracy))
WHERE rn = 1

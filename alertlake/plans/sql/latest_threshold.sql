-- Threshold of each model's newest run.
SELECT model, trained_at, best_thr, COALESCE(best_thr, 0.5) AS eval_thr
FROM model_metrics QUALIFY row_number() OVER (PARTITION BY model ORDER BY trained_at DESC) = 1

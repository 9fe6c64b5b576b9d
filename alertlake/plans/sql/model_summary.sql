-- Stored metrics, newest first, short column set.
SELECT model, auc, ap, best_f1, trained_at, n_train, CAST(NULL AS DOUBLE) AS best_thr, CAST(NULL AS BIGINT) AS n_test,
       CAST(NULL AS DOUBLE) AS pos_rate_test, CAST(NULL AS VARCHAR) AS features_json
FROM model_metrics ORDER BY trained_at DESC NULLS LAST, model ASC NULLS LAST

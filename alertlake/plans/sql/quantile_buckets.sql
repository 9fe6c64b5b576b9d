-- Per-model cut-offs from the 99.5 / 99 / 97 % quantiles, separated, and every score bucketed.
WITH c AS (
  SELECT model, id, COALESCE(risk_score, score, pred_proba) AS s FROM alert_scores
  WHERE COALESCE(risk_score, score, pred_proba) IS NOT NULL
), q AS (
  SELECT model, quantile_cont(s, 0.995) AS c0, quantile_cont(s, 0.99) AS h0, quantile_cont(s, 0.97) AS m0 FROM c GROUP BY model
), s1 AS (SELECT model, greatest(c0, h0, m0) AS crit, h0, m0 FROM q),
s2 AS (SELECT model, crit, least(crit, greatest(h0, m0)) AS high, m0 AS med FROM s1),
s3 AS (SELECT model, crit, CASE WHEN high >= crit THEN greatest(med, least(crit - 1e-6, high)) ELSE high END AS high, med FROM s2),
s4 AS (SELECT model, crit, high, CASE WHEN med >= high THEN greatest(0.0, least(high - 1e-6, med)) ELSE med END AS med FROM s3)
SELECT c.model, c.id, c.s AS score, s4.crit, s4.high, s4.med,
       CASE WHEN c.s >= s4.crit THEN 'Critical' WHEN c.s >= s4.high THEN 'High' WHEN c.s >= s4.med THEN 'Medium' ELSE 'Low' END AS bucket
FROM c JOIN s4 USING (model)

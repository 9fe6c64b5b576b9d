-- Scores rescaled per model.
WITH st AS (SELECT model, min(risk_score) AS lo, max(risk_score) AS hi FROM alert_scores GROUP BY model)
SELECT s.model, s.id, CASE WHEN s.risk_score IS NULL THEN NULL WHEN st.hi = st.lo THEN 0.0 ELSE (s.risk_score - st.lo) / (st.hi - st.lo) END AS scaled
FROM alert_scores s JOIN st USING (model)

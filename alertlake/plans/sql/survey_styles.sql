-- Cognitive style per response.
WITH q AS (
  SELECT id, analyst_id,
         CASE statement_2_1 WHEN 'True' THEN 1.0 WHEN 'False' THEN 0.0 ELSE 0.5 END AS q1,
         CASE statement_2_2 WHEN 'True' THEN 1.0 WHEN 'False' THEN 0.0 ELSE 0.5 END AS q2,
         CASE statement_2_3 WHEN 'True' THEN 1.0 WHEN 'False' THEN 0.0 ELSE 0.5 END AS q3,
         CASE statement_2_4 WHEN 'True' THEN 1.0 WHEN 'False' THEN 0.0 ELSE 0.5 END AS q4,
         CASE statement_2_5 WHEN 'True' THEN 1.0 WHEN 'False' THEN 0.0 ELSE 0.5 END AS q5
  FROM survey_responses
)
SELECT id, analyst_id, CAST(q1 + q4 + q5 AS DOUBLE) AS analytic_score, CAST(q2 + q3 AS DOUBLE) AS intuitive_score,
       CAST(q1 + q4 + q5 - q2 - q3 AS DOUBLE) AS cognitive_balance,
       CASE WHEN q1 + q4 + q5 - q2 - q3 > 1 THEN 'Analytic' WHEN q1 + q4 + q5 - q2 - q3 < -1 THEN 'Intuitive' ELSE 'Balanced' END AS cognitive_style
FROM q

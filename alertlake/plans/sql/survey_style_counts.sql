-- Responses per cognitive style.
WITH q AS (
  SELECT (CASE statement_2_1 WHEN 'True' THEN 1.0 WHEN 'False' THEN 0.0 ELSE 0.5 END)
       + (CASE statement_2_4 WHEN 'True' THEN 1.0 WHEN 'False' THEN 0.0 ELSE 0.5 END)
       + (CASE statement_2_5 WHEN 'True' THEN 1.0 WHEN 'False' THEN 0.0 ELSE 0.5 END)
       - (CASE statement_2_2 WHEN 'True' THEN 1.0 WHEN 'False' THEN 0.0 ELSE 0.5 END)
       - (CASE statement_2_3 WHEN 'True' THEN 1.0 WHEN 'False' THEN 0.0 ELSE 0.5 END) AS b
  FROM survey_responses
)
SELECT CASE WHEN b > 1 THEN 'Analytic' WHEN b < -1 THEN 'Intuitive' ELSE 'Balanced' END AS cognitive_style, count(*) AS n
FROM q GROUP BY 1

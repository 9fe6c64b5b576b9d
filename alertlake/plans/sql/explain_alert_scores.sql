WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM feature_rows WHERE id IS NOT NULL
), wide AS MATERIALIZED (
    SELECT row_no, COALESCE(CAST(COLUMNS(* EXCLUDE (row_no, id)) AS DOUBLE), 0) FROM alerts
), cells AS MATERIALIZED (
    FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (row_no)) INTO NAME feature VALUE value)
), nodes AS MATERIALIZED (
    SELECT DISTINCT * FROM model_trees WHERE model = 'brf'
), steps AS (
    SELECT a.row_no, n.tree, n.node, n.feature, n.threshold, n.left_node, n.right_node, n.probability,
           '' AS tested, CAST(0 AS DOUBLE) AS change
    FROM alerts a, nodes n WHERE n.node = 0
    UNION ALL
    SELECT s.row_no, n.tree, n.node, n.feature, n.threshold, n.left_node, n.right_node, n.probability,
           s.feature, n.probability - s.probability
    FROM steps s JOIN cells c ON c.row_no = s.row_no AND c.feature = s.feature
    JOIN nodes n ON n.tree = s.tree AND n.node = CASE WHEN c.value <= s.threshold THEN s.left_node ELSE s.right_node END
    WHERE s.left_node <> -1
), added AS (
    SELECT row_no, tested AS feature, sum(change) / (SELECT count(DISTINCT tree) FROM nodes) AS contribution
    FROM steps WHERE tested <> '' GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY row_no ORDER BY round(contribution, 12) DESC, feature) AS rank
    FROM added WHERE round(contribution, 12) > 0
)
SELECT a.id, CAST(r.rank AS INT) AS rank, r.feature, r.contribution FROM ranked r JOIN alerts a USING (row_no) WHERE r.rank <= 3

WITH nodes AS (
    SELECT * FROM lodging_graph WHERE kind = 'node'
),
edges AS (
    SELECT *
    FROM lodging_graph
    WHERE kind = 'edge'
      AND src_id IN (SELECT element_id FROM nodes)
      AND dst_id IN (SELECT element_id FROM nodes)
)
SELECT 'node' AS kind, NULL AS edge_type, count(*) AS loaded_rows, 0 AS rejected_rows FROM nodes
UNION ALL
SELECT 'edge', exported.edge_type, count(edges.kind), count(*) - count(edges.kind)
FROM lodging_graph AS exported LEFT JOIN edges USING (element_id)
WHERE exported.kind = 'edge'
GROUP BY exported.edge_type

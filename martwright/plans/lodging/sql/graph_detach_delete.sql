WITH nodes AS (
    SELECT * FROM lodging_graph WHERE kind = 'node'
),
edges AS (
    SELECT *
    FROM lodging_graph
    WHERE kind = 'edge'
      AND src_id IN (SELECT element_id FROM nodes)
      AND dst_id IN (SELECT element_id FROM nodes)
),
deleted AS (
    SELECT element_id
    FROM nodes
    WHERE list_contains(node_labels, 'Listing') AND availability_365 = 0
)
SELECT element_id, kind, src_id, dst_id, edge_type FROM nodes ANTI JOIN deleted USING (element_id)
UNION ALL
SELECT element_id, kind, src_id, dst_id, edge_type
FROM edges
WHERE src_id NOT IN (FROM deleted) AND dst_id NOT IN (FROM deleted)

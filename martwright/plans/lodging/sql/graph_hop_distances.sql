WITH RECURSIVE nodes AS (
    SELECT * FROM lodging_graph WHERE kind = 'node'
),
edges AS (
    SELECT *
    FROM lodging_graph
    WHERE kind = 'edge'
      AND src_id IN (SELECT element_id FROM nodes)
      AND dst_id IN (SELECT element_id FROM nodes)
),
ties AS (
    SELECT unnest([src_id, dst_id]) AS here, unnest([dst_id, src_id]) AS there
    FROM edges
    WHERE edge_type IN ('HOSTS', 'WROTE', 'REVIEWS')
),
reached (element_id, hops) USING KEY (element_id) AS (
    SELECT element_id, 0::BIGINT
    FROM nodes
    WHERE list_contains(node_labels, 'Listing') AND node_key = '7000000001'
    UNION ALL
    SELECT DISTINCT there, hops + 1
    FROM reached JOIN ties ON here = element_id
    WHERE there NOT IN (SELECT element_id FROM recurring.reached)
)
SELECT element_id, hops FROM reached

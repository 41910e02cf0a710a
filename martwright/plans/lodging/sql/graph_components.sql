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
labelled (element_id, component_id) USING KEY (element_id) AS (
    SELECT element_id, element_id FROM nodes
    UNION ALL
    SELECT there, min(changed.component_id)
    FROM labelled AS changed
    JOIN ties ON here = changed.element_id
    JOIN recurring.labelled AS known ON known.element_id = there
    WHERE changed.component_id < known.component_id
    GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labelled

WITH nodes AS (
    SELECT element_id,
           coalesce(array_to_string(list_sort(list_distinct(node_labels)), ':'), '') AS label_set
    FROM lodging_graph
    WHERE kind = 'node'
)
SELECT sources.label_set AS source_labels, edge_type, targets.label_set AS target_labels,
       count(*) AS edge_count
FROM lodging_graph
JOIN nodes AS sources ON sources.element_id = src_id
JOIN nodes AS targets ON targets.element_id = dst_id
WHERE kind = 'edge'
GROUP BY ALL

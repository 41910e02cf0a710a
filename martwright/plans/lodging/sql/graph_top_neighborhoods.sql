WITH listings AS (
    SELECT * FROM lodging_graph WHERE kind = 'node' AND list_contains(node_labels, 'Listing')
),
neighborhoods AS (
    SELECT * FROM lodging_graph WHERE kind = 'node' AND list_contains(node_labels, 'Neighborhood')
),
located AS (
    SELECT src_id, dst_id FROM lodging_graph WHERE kind = 'edge' AND edge_type = 'IN_NEIGHBORHOOD'
)
SELECT neighborhoods.node_name AS neighborhood_name, neighborhoods.node_key AS neighborhood_id,
       count(*) AS listing_count
FROM listings
JOIN located AS edge ON edge.src_id = listings.element_id
JOIN neighborhoods ON neighborhoods.element_id = edge.dst_id
GROUP BY ALL
ORDER BY listing_count DESC, neighborhood_name NULLS LAST, neighborhood_id NULLS LAST
LIMIT 5

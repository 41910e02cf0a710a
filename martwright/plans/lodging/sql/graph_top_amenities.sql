WITH listings AS (
    SELECT * FROM lodging_graph WHERE kind = 'node' AND list_contains(node_labels, 'Listing')
),
amenities AS (
    SELECT * FROM lodging_graph WHERE kind = 'node' AND list_contains(node_labels, 'Amenity')
),
offering AS (
    SELECT src_id, dst_id FROM lodging_graph WHERE kind = 'edge' AND edge_type = 'HAS'
)
SELECT amenities.node_name AS amenity_name, count(*) AS listing_count
FROM listings
JOIN offering AS edge ON edge.src_id = listings.element_id
JOIN amenities ON amenities.element_id = edge.dst_id
GROUP BY ALL
ORDER BY listing_count DESC, amenity_name NULLS LAST
LIMIT 5

WITH listings AS (
    SELECT * FROM lodging_graph WHERE kind = 'node' AND list_contains(node_labels, 'Listing')
),
neighborhoods AS (
    SELECT * FROM lodging_graph WHERE kind = 'node' AND list_contains(node_labels, 'Neighborhood')
),
located AS (
    SELECT src_id, dst_id FROM lodging_graph WHERE kind = 'edge' AND edge_type = 'IN_NEIGHBORHOOD'
)
SELECT listings.node_key AS listing_id, listings.node_name AS listing_name,
       listings.property_type, listings.price, listings.availability_365
FROM listings
JOIN located AS edge ON edge.src_id = listings.element_id
JOIN neighborhoods ON neighborhoods.element_id = edge.dst_id
WHERE listings.bedrooms = 3 AND neighborhoods.node_name = 'Clarksville'
ORDER BY listings.price NULLS LAST, listings.element_id
LIMIT 5

WITH hosts AS (
    SELECT * FROM lodging_graph WHERE kind = 'node' AND list_contains(node_labels, 'Host')
),
listings AS (
    SELECT * FROM lodging_graph WHERE kind = 'node' AND list_contains(node_labels, 'Listing')
),
hosting AS (
    SELECT src_id, dst_id FROM lodging_graph WHERE kind = 'edge' AND edge_type = 'HOSTS'
)
SELECT listings.node_key AS listing_id, listings.node_name AS listing_name,
       listings.property_type, listings.price, listings.availability_365
FROM hosts
JOIN hosting AS edge ON edge.src_id = hosts.element_id
JOIN listings ON listings.element_id = edge.dst_id
WHERE hosts.node_key = '5000000001'
ORDER BY listings.price NULLS LAST, listings.element_id
LIMIT 10

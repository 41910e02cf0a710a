WITH users AS (
    SELECT * FROM lodging_graph WHERE kind = 'node' AND list_contains(node_labels, 'User')
),
reviews AS (
    SELECT * FROM lodging_graph WHERE kind = 'node' AND list_contains(node_labels, 'Review')
),
listings AS (
    SELECT * FROM lodging_graph WHERE kind = 'node' AND list_contains(node_labels, 'Listing')
),
wrote AS (
    SELECT src_id, dst_id FROM lodging_graph WHERE kind = 'edge' AND edge_type = 'WROTE'
),
about AS (
    SELECT src_id, dst_id FROM lodging_graph WHERE kind = 'edge' AND edge_type = 'REVIEWS'
)
SELECT users.node_key AS user_id, users.node_name AS user_name
FROM users
JOIN wrote ON wrote.src_id = users.element_id
JOIN reviews ON reviews.element_id = wrote.dst_id
JOIN about ON about.src_id = reviews.element_id
JOIN listings ON listings.element_id = about.dst_id
WHERE listings.node_key = '7000000001'
ORDER BY user_name NULLS LAST, user_id NULLS LAST
LIMIT 10

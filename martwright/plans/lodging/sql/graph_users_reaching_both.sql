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
users AS (
    SELECT * FROM lodging_graph WHERE kind = 'node' AND list_contains(node_labels, 'User')
),
amenities AS (
    SELECT * FROM lodging_graph WHERE kind = 'node' AND list_contains(node_labels, 'Amenity')
),
paths AS (
    SELECT one.src_id AS origin, amenities.node_name AS amenity,
           [one.element_id, two.element_id, three.element_id] AS steps
    FROM edges AS one
    JOIN edges AS two ON two.src_id = one.dst_id
    JOIN edges AS three ON three.src_id = two.dst_id
    JOIN amenities ON amenities.element_id = three.dst_id
    WHERE amenities.node_name IN ('Washer', 'Dryer')
)
SELECT element_id, node_key AS user_id, node_name AS user_name
FROM users
WHERE element_id IN (
    SELECT origin
    FROM paths AS washer JOIN paths AS dryer USING (origin)
    WHERE washer.amenity = 'Washer' AND dryer.amenity = 'Dryer'
      AND list_unique(washer.steps || dryer.steps) = 6
)

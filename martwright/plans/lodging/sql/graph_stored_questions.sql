WITH nodes AS (FROM lodging_graph WHERE kind = 'node'),
edges AS (
    SELECT edge.edge_type, edge.src_id, edge.dst_id, src.bedrooms,
           src.node_labels AS src_labels, dst.node_labels AS dst_labels
    FROM lodging_graph AS edge
    JOIN nodes AS src ON src.element_id = edge.src_id
    JOIN nodes AS dst ON dst.element_id = edge.dst_id
    WHERE edge.kind = 'edge'
),
matches AS (
    SELECT 'host_listings' AS question, src_id AS subject_id, dst_id AS answer_id, 10 AS places
    FROM edges
    WHERE edge_type = 'HOSTS' AND 'Host' IN src_labels AND 'Listing' IN dst_labels
    UNION ALL
    SELECT 'neighborhood_listings', dst_id, src_id, 5
    FROM edges
    WHERE edge_type = 'IN_NEIGHBORHOOD' AND 'Listing' IN src_labels AND bedrooms = 3
      AND 'Neighborhood' IN dst_labels
    UNION ALL
    SELECT 'listing_reviewers', about.dst_id, wrote.src_id, 10
    FROM edges AS wrote JOIN edges AS about ON about.src_id = wrote.dst_id
    WHERE wrote.edge_type = 'WROTE' AND 'User' IN wrote.src_labels AND 'Review' IN wrote.dst_labels
      AND about.edge_type = 'REVIEWS' AND 'Listing' IN about.dst_labels
)
SELECT question, subject_id,
       row_number() OVER (
           PARTITION BY question, subject_id
           ORDER BY if(question = 'listing_reviewers', NULL, price),
                    if(question = 'listing_reviewers', node_name, NULL),
                    if(question = 'listing_reviewers', node_key, NULL),
                    answer_id
       ) AS place,
       answer_id, node_key AS answer_key, node_name AS answer_name, price,
       count(*) OVER (PARTITION BY question, subject_id) AS match_count
FROM matches JOIN nodes ON element_id = answer_id
QUALIFY place <= places

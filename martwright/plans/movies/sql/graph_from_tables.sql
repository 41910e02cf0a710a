WITH nodes (node_id, node_label, node_name) AS (
    SELECT 'Title:' || tconst, 'Title', primary_title FROM title_basics
    UNION ALL
    SELECT 'Person:' || nconst, 'Person', primary_name FROM name_basics
),
links (src, dst) AS (
    SELECT DISTINCT 'Person:' || nconst, 'Title:' || tconst FROM title_principals
    UNION ALL
    SELECT 'Title:' || tconst, 'Title:' || parent_tconst FROM title_episode
),
edges AS (
    SELECT *
    FROM links
    WHERE src IN (SELECT node_id FROM nodes) AND dst IN (SELECT node_id FROM nodes)
)
SELECT *,
       (SELECT count(*) FROM edges WHERE src = node_id) AS out_degree,
       (SELECT count(*) FROM edges WHERE dst = node_id) AS in_degree
FROM nodes

-- uses: latest_encodings
WITH RECURSIVE walk AS (
    SELECT encoding_id, encoding_id AS reached, clone_of AS parent, [encoding_id] AS visited
    FROM latest_encodings
    UNION ALL
    SELECT w.encoding_id, e.encoding_id, e.clone_of, list_append(w.visited, e.encoding_id)
    FROM walk w JOIN latest_encodings e ON e.encoding_id = w.parent
    WHERE NOT list_contains(w.visited, e.encoding_id)
), ends AS (
    SELECT encoding_id, if(parent IS NULL, 'rooted', 'broken') AS lineage,
           reached AS root_encoding_id, (len(visited) - 1)::INT AS depth
    FROM walk WHERE parent IS NULL OR parent NOT IN (SELECT encoding_id FROM latest_encodings)
)
SELECT encoding_id, coalesce(lineage, 'loop') AS lineage, root_encoding_id, depth
FROM latest_encodings LEFT JOIN ends USING (encoding_id)

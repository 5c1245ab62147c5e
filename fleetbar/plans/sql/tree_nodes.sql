-- Every node of each layout tree that survives pruning, with parent, path and workspace.
WITH RECURSIVE t AS (
  SELECT tree_id, any_value(host_id) AS host_id, any_value(doc) AS doc FROM trees
  WHERE doc IS NOT NULL GROUP BY tree_id
), roots AS (
  SELECT tree_id, host_id, doc::JSON AS node FROM t WHERE json_valid(doc)
), n(tree_id, host_id, node, path, parent_id, grp) AS (
  SELECT tree_id, host_id, node, []::INTEGER[], NULL::BIGINT,
         CASE WHEN json_extract_string(node, '$.type') = 'workspace' THEN json_extract_string(node, '$.name') ELSE 'root' END
  FROM roots
  WHERE TRY_CAST(json_extract(node, '$.id') AS BIGINT) IS NOT NULL
    AND coalesce(json_extract_string(node, '$.name'), '') <> '__i3'
    AND coalesce(json_extract_string(node, '$.type'), '') <> 'dockarea'
  UNION ALL
  SELECT n.tree_id, n.host_id, c.value, list_append(n.path, CAST(c.key AS INTEGER)),
         TRY_CAST(json_extract(n.node, '$.id') AS BIGINT),
         CASE WHEN json_extract_string(c.value, '$.type') = 'workspace' THEN json_extract_string(c.value, '$.name') ELSE n.grp END
  FROM n, json_each(n.node, '$.nodes') AS c
  WHERE json_type(n.node, '$.nodes') = 'ARRAY'
    AND coalesce(json_extract_string(c.value, '$.name'), '') <> '__i3'
    AND coalesce(json_extract_string(c.value, '$.type'), '') <> 'dockarea'
)
SELECT tree_id, host_id, TRY_CAST(json_extract(node, '$.id') AS BIGINT) AS node_id, parent_id, path, grp AS group_name,
       TRY_CAST(json_extract(node, '$.window') AS BIGINT) AS payload,
       coalesce(TRY_CAST(json_extract(node, '$.focused') AS BOOLEAN), false) AS marked,
       coalesce(TRY_CAST(json_extract(node, '$.fullscreen_mode') AS BIGINT) <> 0, false) AS flag,
       coalesce(json_array_length(node, '$.nodes'), 0) = 0 AS leaf
FROM n

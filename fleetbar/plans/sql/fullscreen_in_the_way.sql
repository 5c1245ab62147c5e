-- Per snapshot, whether a child of the focused node's parent is full-screen.
WITH n AS (
{tree_nodes}
), f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tree_id ORDER BY path) AS rn FROM n WHERE marked) WHERE rn = 1
), sib AS (
  SELECT tree_id, parent_id, bool_or(flag) AS any_flag FROM n WHERE parent_id IS NOT NULL GROUP BY ALL
), taken AS (
  SELECT tree_id, any_value(taken_at) AS taken_at FROM trees GROUP BY tree_id
)
SELECT f.tree_id, f.host_id, taken.taken_at, f.node_id AS focused_node, coalesce(sib.any_flag, f.flag) AS fullscreen_in_way
FROM f LEFT JOIN sib ON sib.tree_id = f.tree_id AND sib.parent_id = f.parent_id LEFT JOIN taken ON taken.tree_id = f.tree_id

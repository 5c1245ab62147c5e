-- Per snapshot, the alt-tab targets of the focused window.
WITH g AS (
{workspace_neighbors}
), t AS (
{tree_neighbors}
), l AS (
{tree_leaves}
), f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tree_id ORDER BY path) AS rn FROM l WHERE marked) WHERE rn = 1
), taken AS (
  SELECT tree_id, any_value(taken_at) AS taken_at FROM trees GROUP BY tree_id
)
SELECT f.tree_id, f.host_id, taken.taken_at, f.payload AS focused_payload, g.next_payload AS ws_next,
       g.prev_payload AS ws_prev, t.next_payload AS all_next, t.prev_payload AS all_prev
FROM f JOIN g USING (tree_id, node_id) JOIN t USING (tree_id, node_id) LEFT JOIN taken USING (tree_id)

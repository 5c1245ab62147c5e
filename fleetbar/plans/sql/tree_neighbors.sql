-- Next and previous window across the whole tree, wrapping around.
WITH l AS (
{tree_leaves}
)
SELECT tree_id, node_id, group_name, payload,
  coalesce(lead(payload) OVER w, first_value(payload) OVER wa) AS next_payload,
  coalesce(lag(payload) OVER w, last_value(payload) OVER wa) AS prev_payload
FROM l
WINDOW w AS (PARTITION BY tree_id ORDER BY path),
       wa AS (PARTITION BY tree_id ORDER BY path ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)

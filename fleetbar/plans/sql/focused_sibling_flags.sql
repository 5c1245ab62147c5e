-- For each parent with a focused child, whether any child is full-screen.
SELECT tree_id, parent_id, bool_or(flag) AS any_flag
FROM ({tree_nodes}) WHERE parent_id IS NOT NULL GROUP BY tree_id, parent_id HAVING bool_or(marked)

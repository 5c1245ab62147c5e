-- Every surviving node of each layout tree.
SELECT tree_id, host_id, node_id, parent_id, path, group_name, payload, marked, flag FROM ({tree_nodes})

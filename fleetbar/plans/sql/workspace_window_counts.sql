-- Windows, full-screen windows and focus per workspace of each snapshot.
SELECT tree_id, host_id, group_name, count(*) AS windows, count(*) FILTER (WHERE flag) AS fullscreen,
       bool_or(marked) AS has_focus
FROM ({tree_leaves}) GROUP BY ALL

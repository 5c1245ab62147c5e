-- Smallest workspace number in 1..20 that each snapshot does not use.
SELECT snapshot_id, host_id,
       CAST((SELECT min(i) FROM range(1, 21) r(i)
             WHERE NOT list_contains(coalesce(list_transform(spaces, lambda s: s.num), []), i)) AS INTEGER) AS free_id
FROM workspaces

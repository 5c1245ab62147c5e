-- Per host, the free workspace number of its latest snapshot.
WITH f AS (
  SELECT snapshot_id, host_id, taken_at,
         CAST((SELECT min(i) FROM range(1, 21) r(i)
               WHERE NOT list_contains(coalesce(list_transform(spaces, lambda s: s.num), []), i)) AS INTEGER) AS free_id,
         row_number() OVER (PARTITION BY host_id ORDER BY taken_at DESC, snapshot_id DESC) AS rn
  FROM workspaces
)
SELECT host_id, snapshot_id, taken_at, free_id FROM f WHERE rn = 1

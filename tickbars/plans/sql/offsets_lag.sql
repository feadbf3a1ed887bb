-- Lag of every consumer group on every topic partition.
WITH ends AS (
  SELECT "partition", min("offset") AS start_offset, max("offset") + 1 AS end_offset
  FROM trade_messages GROUP BY "partition"
), latest AS (
  SELECT group_id, "partition", arg_max("offset", (committed_at, "offset")) AS committed
  FROM consumer_offsets GROUP BY group_id, "partition"
), groups AS (SELECT DISTINCT group_id FROM consumer_offsets)
SELECT g.group_id, e."partition", l.committed, e.end_offset,
       e.end_offset - coalesce(l.committed, e.start_offset) AS lag
FROM groups g CROSS JOIN ends e
LEFT JOIN latest l ON l.group_id = g.group_id AND l."partition" = e."partition"

-- Frames and carried trades per frame kind.
WITH f AS (
  SELECT frame_id, value,
         coalesce(json_valid(value), false) AND value <> '' AS is_json
  FROM feed_frames
), k AS (
  SELECT frame_id, value, is_json,
         CASE WHEN is_json THEN json_type(value) END AS top,
         CASE WHEN is_json THEN json_type(value, '$.type') END AS type_kind,
         CASE WHEN is_json THEN json_extract_string(value, '$.type') END AS type_text,
         CASE WHEN is_json THEN json_type(value, '$.data') END AS data_kind
  FROM f
),
routed AS (
  SELECT frame_id, value,
         CASE WHEN NOT is_json THEN 'malformed'
              WHEN top <> 'OBJECT' OR type_kind IS NULL THEN 'invalid'
              WHEN type_kind = 'VARCHAR' AND type_text = 'trade' AND coalesce(data_kind, '') <> 'ARRAY' THEN 'invalid'
              WHEN type_kind = 'VARCHAR' AND type_text = 'trade' THEN 'trade'
              WHEN type_kind = 'VARCHAR' AND type_text = 'ping' THEN 'ping'
              ELSE 'unknown' END AS kind,
         CAST(CASE WHEN is_json AND top = 'OBJECT' AND type_kind = 'VARCHAR' AND type_text = 'trade'
                        AND data_kind = 'ARRAY' THEN json_array_length(value, '$.data') ELSE 0 END AS INTEGER) AS n_trades
  FROM k
)
SELECT kind, count(*) AS frames, CAST(sum(n_trades) AS BIGINT) AS trades
FROM routed GROUP BY kind

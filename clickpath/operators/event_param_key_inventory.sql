-- Parameter keys by typed slot: entries, rows, rows repeating the key.
WITH rows_ AS (
  SELECT row_number() OVER () AS rid, event_params FROM ga_events
),
entries AS (
  SELECT rid, e.key AS key,
    CASE WHEN e.value.string_value IS NOT NULL THEN 'string'
         WHEN e.value.int_value IS NOT NULL THEN 'int'
         WHEN e.value.double_value IS NOT NULL THEN 'double'
         WHEN e.value.float_value IS NOT NULL THEN 'float'
         ELSE 'none' END AS slot
  FROM (SELECT rid, unnest(event_params) AS e FROM rows_)
),
key_counts AS (
  SELECT rid, key, count(*) AS key_n FROM entries GROUP BY rid, key
),
per_row AS (
  SELECT rid, key, slot, count(*) AS n FROM entries GROUP BY rid, key, slot
)
SELECT p.key, p.slot, sum(p.n) AS entries, count(*) AS rows,
  count(*) FILTER (WHERE k.key_n > 1) AS repeated_rows
FROM per_row p JOIN key_counts k ON p.rid = k.rid AND p.key IS NOT DISTINCT FROM k.key
GROUP BY p.key, p.slot

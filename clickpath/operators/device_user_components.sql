-- Devices grouped through shared logged-in users, by recursive label propagation.
WITH RECURSIVE edges AS (
  SELECT DISTINCT user_pseudo_id AS device, user_id AS usr FROM events_treated
  WHERE user_pseudo_id IS NOT NULL AND user_id IS NOT NULL
),
reach(device, label) AS (
  SELECT device, usr FROM edges
  UNION
  SELECT e2.device, r.label
  FROM reach r JOIN edges e1 ON e1.device = r.device JOIN edges e2 ON e2.usr = e1.usr
),
device_label AS (
  SELECT device, min(label) AS label FROM reach GROUP BY device
),
user_label AS (
  SELECT e.usr, min(d.label) AS label FROM edges e JOIN device_label d USING (device) GROUP BY e.usr
)
SELECT d.device AS user_pseudo_id, d.label AS identity_id,
  (SELECT count(*) FROM device_label x WHERE x.label = d.label) AS devices,
  (SELECT count(*) FROM user_label u WHERE u.label = d.label) AS users
FROM device_label d

-- Distinct change messages and late messages per UTC day of changed_at and normalised kind.
msgs AS (
  SELECT DISTINCT update_id, CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, lower(trim(change_kind)) AS kind,
         received_at - changed_at > INTERVAL 24 HOUR AS late
  FROM title_updates
)
SELECT day, kind, count(*) AS n_messages, count(*) FILTER (WHERE late) AS n_late FROM msgs GROUP BY day, kind

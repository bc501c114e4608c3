SELECT DISTINCT *, lower(rtrim(authorisation_status, ' ')) = 'approved' AS approved
FROM payment_events
WHERE event_type = 'created' AND transaction_timestamp IS NOT NULL

SELECT DISTINCT ON (payment_id) * FROM payment_events
WHERE NOT (${payment_has_null})
ORDER BY event_id DESC

SELECT *, velocity_1h >= 3 AS high_velocity
FROM (${customer_velocity})
WHERE velocity_1h IS NOT NULL

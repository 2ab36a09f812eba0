-- Screenshots created more than 90 days before 2024-07-01.
SELECT name, size, created AT TIME ZONE 'UTC' AS created
FROM assets WHERE created AT TIME ZONE 'UTC' < TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 90 DAY

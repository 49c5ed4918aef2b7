-- Messages created in the 48 h before 2024-04-01 (no upper bound).
SELECT * FROM messages WHERE created > TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 48 HOUR

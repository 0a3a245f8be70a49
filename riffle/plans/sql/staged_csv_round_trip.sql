-- The play log, unchanged.
SELECT user_id, track_id, listen_time FROM plays

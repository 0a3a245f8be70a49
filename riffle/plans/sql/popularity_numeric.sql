-- Catalogue popularity read leniently as a number, with the engagement score.
SELECT track_id, track_genre, popularity, p AS popularity_value, duration_ms * p / 100 AS engagement_score FROM (SELECT *, CASE WHEN regexp_full_match(trim(popularity, E' \t\n\r\f\x0B'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(popularity, E' \t\n\r\f\x0B') AS DOUBLE)) THEN TRY_CAST(trim(popularity, E' \t\n\r\f\x0B') AS DOUBLE) END AS p FROM tracks) t

-- One row per track: each column's most common value, and all genres.
WITH tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t),
r AS (SELECT DISTINCT track_id, CASE WHEN title NOT IN (SELECT t FROM tok) THEN title END AS title, CASE WHEN artists NOT IN (SELECT t FROM tok) THEN artists END AS artists, CASE WHEN album_name NOT IN (SELECT t FROM tok) THEN album_name END AS album_name, CASE WHEN track_genre NOT IN (SELECT t FROM tok) THEN track_genre END AS track_genre,
             duration_ms, CASE WHEN popularity NOT IN (SELECT t FROM tok) THEN popularity END AS popularity FROM tracks),
v AS (SELECT *, CASE WHEN regexp_full_match(trim(popularity, E' \t\n\r\f\x0B'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(popularity, E' \t\n\r\f\x0B') AS DOUBLE)) THEN TRY_CAST(trim(popularity, E' \t\n\r\f\x0B') AS DOUBLE) END AS popularity_value FROM r),
a AS (SELECT track_id, title, count(*) OVER (PARTITION BY track_id) AS kinds FROM v WHERE title IS NOT NULL GROUP BY track_id, title
      QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, title) = 1),
b AS (SELECT track_id, artists, count(*) OVER (PARTITION BY track_id) AS kinds FROM v WHERE artists IS NOT NULL GROUP BY track_id, artists
      QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, artists) = 1),
c AS (SELECT track_id, album_name, count(*) OVER (PARTITION BY track_id) AS kinds FROM v WHERE album_name IS NOT NULL GROUP BY track_id, album_name
      QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, album_name) = 1),
d AS (SELECT track_id, duration_ms, count(*) OVER (PARTITION BY track_id) AS kinds FROM v WHERE duration_ms IS NOT NULL GROUP BY track_id, duration_ms
      QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, duration_ms DESC) = 1),
e AS (SELECT track_id, popularity_value, count(*) OVER (PARTITION BY track_id) AS kinds FROM v WHERE popularity_value IS NOT NULL GROUP BY track_id, popularity_value
      QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, popularity_value DESC) = 1),
g AS (SELECT track_id, coalesce(list_sort(list(DISTINCT track_genre) FILTER (track_genre IS NOT NULL)), []) AS genres FROM v GROUP BY track_id)
SELECT track_id, title, artists, album_name, duration_ms, popularity_value, genres,
       CAST(coalesce(a.kinds > 1, false) AS INTEGER) + CAST(coalesce(b.kinds > 1, false) AS INTEGER) + CAST(coalesce(c.kinds > 1, false) AS INTEGER)
       + CAST(coalesce(d.kinds > 1, false) AS INTEGER) + CAST(coalesce(e.kinds > 1, false) AS INTEGER) AS conflicts
FROM g LEFT JOIN a USING (track_id) LEFT JOIN b USING (track_id) LEFT JOIN c USING (track_id) LEFT JOIN d USING (track_id) LEFT JOIN e USING (track_id)

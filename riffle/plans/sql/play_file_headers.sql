-- Header fields of each play file, as written and normalised.
WITH objs AS (
  SELECT path, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:[^"\r\n]|"(?:[^"]|"")*")+') AS recs
  FROM play_files WHERE ends_with(path, '.csv')
),
f AS (SELECT path, list_transform(regexp_extract_all(recs[1] || ',', '((?:[^",]|"(?:[^"]|"")*")*),', 1), lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:-2], '""', '"') ELSE x END) AS raw FROM objs WHERE len(recs) > 0)
SELECT path, CAST(unnest(range(1, len(raw) + 1)) AS INTEGER) AS position, unnest(raw) AS raw_name, replace(lower(unnest(raw)), ' ', '_') AS column_name FROM f

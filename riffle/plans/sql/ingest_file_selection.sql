-- Objects under the prefix and whether each is a play file.
SELECT path, ends_with(path, '.csv') AS included, CAST(strlen(content) AS BIGINT) AS n_bytes FROM play_files

"""DuckDB SQL stating what the count-output jobs return, over a view named ``count_lines``."""

PARSED_COUNTS = r"""
SELECT file, "offset", regexp_extract(file, '^(.*)/[^/]*$', 1) AS folder, key, try_cast(tail AS BIGINT) AS n
FROM (
  SELECT file, "offset",
         regexp_extract(line, '(?s)^(.*)\t([^\t]*)$', 1) AS key,
         regexp_replace(regexp_extract(line, '(?s)^(.*)\t([^\t]*)$', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tail
  FROM count_lines WHERE contains(line, chr(9)))
WHERE regexp_matches(tail, '^[+-]?[0-9]+$') AND try_cast(tail AS BIGINT) IS NOT NULL
"""

READ_COUNTS_SQL = PARSED_COUNTS

UNION_COUNTS_SQL = f"SELECT key, n FROM ({PARSED_COUNTS})"

MERGE_COUNTS_SQL = f"""
SELECT key, sum(n)::BIGINT AS n, count(*) AS n_rows
FROM ({PARSED_COUNTS}) WHERE folder = 'counts/linkcounts' GROUP BY key
"""

TITLE_INLINKS_FROM_COUNTS_SQL = f"""
SELECT key AS title, sum(n)::BIGINT AS n
FROM ({PARSED_COUNTS}) WHERE folder IN ('counts/linkcounts', 'counts/titles')
GROUP BY key HAVING count(*) > 1
"""

COUNT_HISTOGRAM_SQL = f"""
SELECT n, count(*) AS n_keys FROM ({PARSED_COUNTS}) WHERE folder = 'counts/linkcounts' GROUP BY n
"""

SORT_BY_COUNT_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, key) AS pos, n, key
FROM ({PARSED_COUNTS}) WHERE folder = 'counts/linkcounts'
"""

HEAVY_HITTERS_FROM_COUNTS_SQL = r"""
SELECT row_number() OVER (ORDER BY hits DESC, ip) AS pos, hits, ip
FROM (
  SELECT regexp_extract(line, '^([0-9.]+)[ \t\n\x0B\f\r]([0-9]+)', 1) AS ip,
         try_cast(regexp_extract(line, '^([0-9.]+)[ \t\n\x0B\f\r]([0-9]+)', 2) AS BIGINT) AS hits
  FROM count_lines
  WHERE regexp_extract(file, '^(.*)/[^/]*$', 1) = 'counts/iphits'
    AND regexp_matches(line, '^([0-9.]+)[ \t\n\x0B\f\r]([0-9]+)'))
WHERE hits IS NOT NULL AND hits > 100
"""

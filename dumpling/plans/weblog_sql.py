"""DuckDB SQL stating what the access-log jobs return, over a view named ``access_log``.

Used by the tests as an independent statement of each result.
"""

HITS_WITH_ADDRESS = r"""
SELECT hit_id, line, received_at, server,
       nullif(regexp_extract(line, '^([0-9.]+)[ \t\n\x0B\f\r]', 1), '') AS ip
FROM (SELECT hit_id, any_value(line) AS line, any_value(received_at) AS received_at,
             any_value(server) AS server
      FROM access_log GROUP BY hit_id)
"""

CLIENT_IPS_SQL = f"SELECT hit_id, ip FROM ({HITS_WITH_ADDRESS}) WHERE ip IS NOT NULL"

HITS_PER_IP_SQL = f"SELECT ip, count(*) AS hits FROM ({CLIENT_IPS_SQL}) GROUP BY ip"

HEAVY_HITTERS_SQL = f"""
SELECT row_number() OVER (ORDER BY hits DESC, ip) AS pos, hits, ip
FROM ({HITS_PER_IP_SQL}) WHERE hits > 100
"""

HEAVY_HITTER_PER_COUNT_SQL = f"SELECT hits, min(ip) AS ip FROM ({HITS_PER_IP_SQL}) WHERE hits > 100 GROUP BY hits"

LOG_LINE_QUARANTINE_SQL = rf"""
SELECT hit_id, timezone('UTC', received_at) AS received_at, server, line,
       CASE WHEN regexp_matches(line, '^[ \t\r\n\x0B\f]*$') THEN 'empty' ELSE 'no_address' END AS reason
FROM ({HITS_WITH_ADDRESS}) WHERE ip IS NULL
"""

IP_HIT_TOTALS_UPSERT_SQL = f"""
SELECT ip, count(*) AS hits, timezone('UTC', min(received_at)) AS first_seen,
       timezone('UTC', max(received_at)) AS last_seen
FROM ({HITS_WITH_ADDRESS}) WHERE ip IS NOT NULL GROUP BY ip
"""

HOURLY_STATUS_COUNTS_SQL = r"""
WITH parsed AS (
  SELECT hit_id,
         try_strptime(regexp_extract(line, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) [+-][0-9]{4}\]', 1), '%d/%b/%Y:%H:%M:%S') AS local,
         regexp_extract(line, '\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} ([+-][0-9]{4})\]', 1) AS zone,
         regexp_extract(line, '" ([1-5])[0-9]{2}( |$)', 1) AS digit
  FROM (SELECT DISTINCT hit_id, line FROM access_log)),
counted AS (
  SELECT date_trunc('hour', local - to_minutes(CAST(zone[1] || '1' AS INT) * (60 * CAST(zone[2:3] AS INT) + CAST(zone[4:5] AS INT)))) AS hour,
         digit || 'xx' AS status_class, count(*) AS hits
  FROM parsed WHERE local IS NOT NULL AND digit <> '' GROUP BY ALL)
SELECT hour, status_class, hits, hits / sum(hits) OVER (PARTITION BY hour) AS share FROM counted
"""

REQUESTS = rf"""
SELECT hit_id, ip, line, local - to_minutes(CAST(zone[1] || '1' AS INT) * (60 * CAST(zone[2:3] AS INT) + CAST(zone[4:5] AS INT))) AS asked
FROM (
  SELECT hit_id, ip, line,
         try_strptime(regexp_extract(line, '\[([0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}) [+-][0-9]{{4}}\]', 1), '%d/%b/%Y:%H:%M:%S') AS local,
         regexp_extract(line, '\[[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} ([+-][0-9]{{4}})\]', 1) AS zone
  FROM ({HITS_WITH_ADDRESS}) WHERE ip IS NOT NULL)
WHERE local IS NOT NULL
"""

IN_SESSIONS = f"""
SELECT *, sum(new::INT) OVER (PARTITION BY ip ORDER BY asked, hit_id ROWS UNBOUNDED PRECEDING) AS session
FROM (
  SELECT *, coalesce(asked - lag(asked) OVER (PARTITION BY ip ORDER BY asked, hit_id) > INTERVAL 30 MINUTE, true) AS new
  FROM ({REQUESTS}))
"""

CLIENT_SESSIONS_SQL = f"""
SELECT ip, min(asked) AS started_at, max(asked) AS ended_at, count(*) AS hits FROM ({IN_SESSIONS}) GROUP BY ip, session
"""

"""DuckDB SQL stating what the wiki dump jobs return, over a view named ``wiki_dump``.

Each file's text is rebuilt with ``string_agg`` and the records are found
with a lazy regular expression, whose left-to-right, non-overlapping matches
are exactly the records of the marker scan. Positions are byte counts of the
text before each match.
"""

from dumpling.plans.weblog_sql import IN_SESSIONS

FOLD = r"'^ +|[\r\n] *|\t'"


def file_texts(table: str) -> str:
    return f"""SELECT file, string_agg(line || chr(10), '' ORDER BY "offset") AS text FROM {table} GROUP BY file"""


def records(table: str, keep_unclosed: bool) -> str:
    """Records of the ``<page>`` scan: ``file, pos, record, closed``."""
    closed = f"""
    SELECT file, pos, record, true AS closed FROM (
      SELECT file, recs[i] AS record,
             coalesce(list_sum(list_transform(list_slice(gaps, 1, i), lambda g: strlen(g))), 0)
             + coalesce(list_sum(list_transform(list_slice(recs, 1, i - 1), lambda x: strlen(x))), 0) AS pos
      FROM (SELECT file, recs, gaps, unnest(range(1, len(recs) + 1)) AS i FROM parts))"""
    unclosed = """
    SELECT file, strlen(text) - strlen(tail) + strlen(substr(tail, 1, strpos(tail, '<page>') - 1)) AS pos,
           substr(tail, strpos(tail, '<page>')) AS record, false AS closed
    FROM (SELECT file, text, gaps[len(gaps)] AS tail FROM parts) WHERE strpos(tail, '<page>') > 0"""
    body = closed + (" UNION ALL " + unclosed if keep_unclosed else "")
    return f"""
WITH files AS ({file_texts(table)}),
     parts AS (SELECT file, text, regexp_extract_all(text, '(?s)<page>.*?</page>') AS recs,
                      string_split_regex(text, '(?s)<page>.*?</page>') AS gaps FROM files)
{body}
"""


RECORDS = records("wiki_dump", keep_unclosed=True)

READ_DUMP_RECORDS_SQL = RECORDS

FOLD_WHITESPACE_SQL = f"""
SELECT file, pos, '<page>' || regexp_replace(substr(record, 7), {FOLD}, ' ', 'g') AS folded FROM ({RECORDS})
"""

STRIP_WHITESPACE_SQL = rf"""
SELECT file, pos, stripped, strlen(stripped) AS n_bytes
FROM (SELECT file, pos, regexp_replace(record, '[ \t\r\n]', '', 'g') AS stripped FROM ({RECORDS}))
"""

PAGE_SIZES_SQL = f"SELECT file, pos, strlen(folded) AS n_bytes FROM ({FOLD_WHITESPACE_SQL})"

PAGE_SIZE_HISTOGRAM_SQL = f"SELECT n_bytes, count(*) AS n_pages FROM ({PAGE_SIZES_SQL}) GROUP BY n_bytes"

TITLES = f"""
SELECT regexp_replace(substr(t, 8, length(t) - 15), {FOLD}, ' ', 'g') AS title
FROM (SELECT unnest(regexp_extract_all(text, '(?s)<title>.*?</title>')) AS t FROM ({file_texts("wiki_dump")}))
"""

PAGE_TITLES_SQL = f"SELECT title, 0::BIGINT AS n FROM ({TITLES})"

WIKI_LINKS_SQL = rf"""
SELECT file, pos, regexp_replace(raw, {FOLD}, ' ', 'g') AS target
FROM (SELECT file, pos, unnest(range(len(found))) AS n, unnest(found) AS raw
      FROM (SELECT file, pos, regexp_extract_all(record, '(?s)\[\[(.*?)\]\]', 1) AS found FROM ({RECORDS})))
"""

LINK_COUNTS_SQL = f"SELECT target, count(*) AS n FROM ({WIKI_LINKS_SQL}) GROUP BY target"

TITLE_INLINKS_SQL = f"""
SELECT key AS title, sum(n)::BIGINT AS n FROM (
  SELECT title AS key, 0 AS n FROM ({TITLES})
  UNION ALL SELECT target, n FROM ({LINK_COUNTS_SQL}))
GROUP BY key HAVING count(*) > 1
"""

INLINK_HISTOGRAM_SQL = f"SELECT n, count(*) AS n_titles FROM ({TITLE_INLINKS_SQL}) GROUP BY n"

MOST_LINKED_TITLES_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, title) AS pos, n, title FROM ({TITLE_INLINKS_SQL})
"""

RED_LINKS_SQL = f"""
SELECT target, n FROM ({LINK_COUNTS_SQL}) WHERE target NOT IN (SELECT title FROM ({TITLES}))
"""

DUMP_FILE_CHECK_SQL = rf"""
WITH per_file AS (
  SELECT file, count(*) AS n_lines,
         arg_max(trimmed, "offset") FILTER (WHERE trimmed <> '') AS last_line
  FROM (SELECT file, "offset", regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS trimmed FROM wiki_dump)
  GROUP BY file),
per_record AS (
  SELECT file, count(*) AS n_records, count(*) FILTER (WHERE NOT closed) AS n_unclosed,
         count(*) FILTER (WHERE NOT regexp_matches(record, '(?s)<title>.*?</title>')) AS n_untitled
  FROM ({RECORDS}) GROUP BY file)
SELECT file, n_lines, coalesce(n_records, 0) AS n_records, coalesce(n_unclosed, 0) AS n_unclosed,
       coalesce(n_untitled, 0) AS n_untitled, coalesce(last_line = '</mediawiki>', false) AS complete
FROM per_file LEFT JOIN per_record USING (file)
"""

NAMESPACES = "'^(Talk|(?:User|Project|File|Template|Help|Category)(?: talk)?):'"

NAMESPACE_PAGE_COUNTS_SQL = f"""
SELECT regexp_extract(regexp_replace(regexp_extract(record, '(?s)<title>(.*?)</title>', 1), {FOLD}, ' ', 'g'),
                      {NAMESPACES}, 1) AS namespace,
       count(*) AS n_pages, sum(n_bytes)::BIGINT AS n_bytes
FROM ({RECORDS}) JOIN ({PAGE_SIZES_SQL}) USING (file, pos) GROUP BY ALL
"""


def decoded(text: str) -> str:
    """Decode the five named entities; the test tables hold no numeric references."""
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"), ("&amp;", "&")):
        text = f"replace({text}, '{entity}', '{char}')"
    return text


def page_name(name: str) -> str:
    name = f"trim(regexp_replace(replace({name}, '_', ' '), ' +', ' ', 'g'), ' ')"
    name = f"upper({name}[1]) || {name}[2:]"
    prefix = f"regexp_extract({name}, {NAMESPACES})"
    rest = f"substr({name}, length({prefix}) + 1)"
    return f"{prefix} || CASE WHEN {prefix} = '' THEN {rest} ELSE upper({rest}[1]) || {rest}[2:] END"


def canonical(name: str) -> str:
    """The page name behind a title or link target; character references are decoded for the named entities only."""
    return page_name(f"split_part(split_part({decoded(name)}, '|', 1), '#', 1)")


CANONICAL_LINK_COUNTS_SQL = f"""
SELECT name AS target, sum(n)::BIGINT AS n, name IN (SELECT {canonical("title")} FROM ({TITLES})) AS exists
FROM (SELECT {canonical("target")} AS name, n FROM ({LINK_COUNTS_SQL})) WHERE name <> '' GROUP BY name
"""

PAGE_LINKS = rf"""
WITH pages AS (
  SELECT record, CASE WHEN regexp_matches(record, '(?s)<title>.*?</title>') THEN
           regexp_replace(regexp_extract(record, '(?s)<title>(.*?)</title>', 1), {FOLD}, ' ', 'g') END AS title
  FROM ({RECORDS})),
links AS (
  SELECT title AS src, regexp_replace(unnest(regexp_extract_all(record, '(?s)\[\[(.*?)\]\]', 1)), {FOLD}, ' ', 'g') AS dst
  FROM pages)
SELECT {canonical("src")} AS src, {canonical("dst")} AS dst FROM links
"""

ORPHAN_PAGES_SQL = f"""
SELECT DISTINCT name AS title FROM (SELECT {canonical("title")} AS name FROM ({TITLES}))
WHERE name <> '' AND name NOT IN (SELECT dst FROM ({PAGE_LINKS}) WHERE src IS NULL OR src <> dst)
"""

CLICKSTREAM_SQL = rf"""
WITH requests AS (
  SELECT *, url_decode(split_part(regexp_extract(line, '"GET /wiki/([^ ]*) ', 1), '?', 1)) AS page FROM ({IN_SESSIONS})),
named AS (SELECT *, {page_name("page")} AS title FROM requests),
views AS (
  SELECT title, coalesce(lag(title) OVER (PARTITION BY ip, session ORDER BY asked, hit_id), '') AS prev FROM named WHERE title <> ''),
links AS (SELECT DISTINCT src AS prev, dst AS title, true AS linked FROM ({PAGE_LINKS}) WHERE src <> '')
SELECT prev, title, n, coalesce(linked, false) AS linked
FROM (SELECT prev, title, count(*) AS n FROM views GROUP BY ALL) LEFT JOIN links USING (prev, title)
"""

WIKI_LINK_GRAPH_SQL = rf"""
WITH pages AS (
  SELECT file, pos, record,
         regexp_replace(regexp_extract(record, '(?s)<title>(.*?)</title>', 1), {FOLD}, ' ', 'g') AS src
  FROM ({RECORDS}) WHERE regexp_matches(record, '(?s)<title>(.*?)</title>')),
links AS (
  SELECT src, regexp_replace(unnest(regexp_extract_all(record, '(?s)\[\[(.*?)\]\]', 1)), {FOLD}, ' ', 'g') AS dst
  FROM pages)
SELECT src, dst, dst IN (SELECT title FROM ({TITLES})) AS exists FROM links
"""

PAGERANK_ON_WIKI_LINKS_SQL = f"""
WITH RECURSIVE v AS (SELECT DISTINCT title FROM ({TITLES})),
     total AS (SELECT count(*)::DOUBLE AS n FROM v),
     edges AS (SELECT src, dst FROM ({WIKI_LINK_GRAPH_SQL}) WHERE exists AND src IN (SELECT title FROM v)),
     deg AS (SELECT src, count(*) AS d FROM edges GROUP BY src),
     r(i, title, rank) AS (
        SELECT 0, title, 0.1::DOUBLE FROM v
        UNION ALL
        SELECT i, title, sum(x) FROM (
            SELECT r.i + 1 AS i, e.dst AS title, 0.85 / (SELECT n FROM total) * r.rank / deg.d AS x
            FROM r JOIN edges e ON e.src = r.title JOIN deg ON deg.src = r.title WHERE r.i < 20
            UNION ALL
            SELECT r.i + 1, r.title, 0.15 / (SELECT n FROM total) FROM r WHERE r.i < 20)
        GROUP BY i, title)
SELECT title, rank FROM r WHERE i = 20
"""


def element(text: str, name: str) -> str:
    return f"regexp_extract_all({text}, '(?s)<{name}(?:\\s[^>]*)?>(.*?)</{name}>', 1)[1]"


def whole_number(text: str, kind: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS {kind}) END"


REVISION_TABLE_SQL = rf"""
WITH pages AS (
  SELECT file, pos, split_part(record, '<revision>', 1) AS head,
         regexp_extract_all(record, '(?s)<revision>.*?(?:</revision>|\z)') AS revisions,
         string_split_regex(record, '(?s)<revision>.*?(?:</revision>|\z)') AS gaps
  FROM ({RECORDS})),
each AS (
  SELECT *, revisions[i] AS revision,
         pos + list_sum(list_transform(gaps[:i], lambda g: strlen(g)))
             + coalesce(list_sum(list_transform(revisions[:i - 1], lambda r: strlen(r))), 0) AS start
  FROM (SELECT *, unnest(range(1, len(revisions) + 1)) AS i FROM pages))
SELECT file, start::BIGINT AS pos, {decoded(element("head", "title"))} AS title,
       {whole_number(element("head", "ns"), "INTEGER")} AS ns, {whole_number(element("head", "id"), "BIGINT")} AS page_id,
       {whole_number(element("revision", "id"), "BIGINT")} AS rev_id,
       CASE WHEN regexp_full_match({element("revision", "timestamp")}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
            THEN TRY_CAST({element("revision", "timestamp")} AS TIMESTAMPTZ) END AS edited_at,
       {decoded(element("revision", "username"))} AS editor, {decoded(element("revision", "text"))} AS text
FROM each
"""

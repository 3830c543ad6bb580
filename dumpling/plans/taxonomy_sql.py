"""DuckDB SQL stating what the taxonomy jobs return, over views ``taxon_dump`` and ``taxon_lines``."""

from dumpling.plans.wiki_sql import records

TAXON_RECORDS = records("taxon_dump", keep_unclosed=False)

READ_TAXON_RECORDS_SQL = f"SELECT file, pos, record FROM ({TAXON_RECORDS})"

TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
LINK = r"'(?s)\[\[(.*?)\]\]'"

NAMED = rf"""
SELECT file, pos, record, body,
       CASE WHEN body IS NULL THEN NULL
            ELSE regexp_replace(regexp_extract(chosen, '^[''\[]*([^''\]]*)', 1), {TRIM}, '', 'g') END AS title
FROM (
  SELECT *, CASE WHEN head = '' THEN regexp_extract(skipped, {LINK}, 1)
                 WHEN length(head) = 2 AND regexp_extract(body, '(?s)''''(.+?)''''', 1) <> ''
                      THEN regexp_extract(body, '(?s)''''(.+?)''''', 1)
                 ELSE head END AS chosen
  FROM (
    SELECT *, regexp_replace(split_part(skipped, '[[', 1), {TRIM}, '', 'g') AS head
    FROM (
      SELECT *, regexp_replace(body, '^[''\t\n *]+', '') AS skipped
      FROM (
        SELECT file, pos, record,
               list_extract(regexp_extract_all(record, '(?:== Name ==|==Name==)([^()=]+)', 1), -1) AS body
        FROM ({TAXON_RECORDS})))))
"""

TAXON_NAMES_SQL = f"SELECT file, pos, title FROM ({NAMED}) WHERE title <> ''"

TAXON_LINKS_SQL = rf"""
SELECT file, pos, title,
       list_transform(
         flatten(list_transform(
           regexp_extract_all(record, '(?:== Taxonavigation ==|==Taxonavigation==)([^()=]+)', 1),
           lambda b: regexp_extract_all(b, {LINK}, 1))),
         lambda x: replace(replace(x, ' ', '_'), ':', '_')) AS links
FROM ({NAMED}) WHERE title <> ''
"""

TAXON_PARENTS = rf"""
SELECT title, CASE WHEN parent <> '' AND parent <> title THEN parent END AS parent
FROM (
  SELECT title,
         split_part(regexp_extract(list_extract(list_filter(
           regexp_extract_all(regexp_extract(record, '(?:== Taxonavigation ==|==Taxonavigation==)([^()=]+)', 1),
                              '(?s)(?:: )?\[\[.*?\]\]'),
           lambda link: starts_with(link, ': [[')), -1), {LINK}, 1), '|', 1) AS parent
  FROM ({NAMED}) WHERE title <> '')
"""

TAXON_SUBTREE_SIZES_SQL = f"""
WITH RECURSIVE
links AS MATERIALIZED (SELECT DISTINCT title, parent FROM ({TAXON_PARENTS})),
below(title, taxon) AS (
  SELECT title, parent FROM links WHERE parent IS NOT NULL
  UNION
  SELECT below.title, links.parent FROM below JOIN links ON links.title = below.taxon WHERE links.parent IS NOT NULL)
SELECT taxon,
       (SELECT count(*) FROM links WHERE parent = taxon) AS n_children,
       (SELECT count(*) FROM below WHERE below.taxon = taxa.taxon AND below.title <> taxa.taxon) AS n_below
FROM (SELECT title AS taxon FROM links UNION SELECT parent FROM links WHERE parent IS NOT NULL) AS taxa
"""

TAXON_MISMATCHES_SQL = rf"""
WITH parents AS MATERIALIZED (SELECT DISTINCT title, parent FROM ({TAXON_PARENTS})),
entries AS (
  SELECT title, unnest(regexp_extract_all(regexp_extract(record, '(?:== Taxonavigation ==|==Taxonavigation==)([^()=]+)', 1),
                                          '(?s)(?:'''')?\[\[.*?\]\]')) AS link
  FROM ({NAMED}) WHERE title <> ''),
upward AS (SELECT parent, title AS child FROM parents WHERE parent IS NOT NULL),
downward AS (
  SELECT DISTINCT title AS parent, split_part(regexp_extract(link, {LINK}, 1), '|', 1) AS child
  FROM entries WHERE starts_with(link, '''''[[')),
mismatches AS (
  SELECT parent, child, 'child_entry' AS missing FROM (FROM upward EXCEPT FROM downward)
  UNION ALL SELECT parent, child, 'parent_entry' FROM (FROM downward EXCEPT FROM upward))
SELECT * FROM mismatches
WHERE parent <> child AND parent IN (SELECT title FROM parents) AND child IN (SELECT title FROM parents)
"""

BUILD_TAXON_GRAPH_SQL = f"""
SELECT title, 0.1::DOUBLE AS rank, list_sort(flatten(list(links))) AS links FROM ({TAXON_LINKS_SQL}) GROUP BY title
"""

TAXON_DROPPED_PAGES_SQL = f"""
SELECT file, pos,
       CASE WHEN regexp_matches(record, '(?s)<title>(.*?)</title>')
            THEN regexp_extract(record, '(?s)<title>(.*?)</title>', 1) END AS title,
       CASE WHEN body IS NULL THEN 'no_name_section' ELSE 'empty_name' END AS reason
FROM ({NAMED}) WHERE title IS NULL OR title = ''
"""

LINE_PAGE_TITLES_SQL = """
SELECT file, "offset", split_part(line, ',', 1) AS title FROM taxon_lines WHERE strpos(line, ',') > 1
"""

LINE_PAGE_LINKS_SQL = rf"""
SELECT file, "offset", title,
       CASE WHEN s = 0 THEN []::VARCHAR[]
            ELSE list_transform(regexp_extract_all(substr(line, s, e - s), {LINK}, 1),
                                lambda x: replace(replace(x, ' ', '_'), ':', '_')) END AS links
FROM (
  SELECT file, "offset", line, split_part(line, ',', 1) AS title,
         strpos(line, '== Taxonavigation ==') AS s, strpos(line, '== Name ==') AS e
  FROM taxon_lines WHERE strpos(line, ',') > 1)
WHERE s = 0 OR e > s
"""

BUILD_TAXON_GRAPH_WEIGHTED_SQL = f"""
SELECT title, 0.1::DOUBLE * count(*) AS rank, list_sort(flatten(list(links))) AS links
FROM ({LINE_PAGE_LINKS_SQL}) GROUP BY title
"""

TAXON_PAGE_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM taxon_lines) AS n_lines,
       (SELECT count(*) FROM ({LINE_PAGE_LINKS_SQL})) AS n_kept,
       (SELECT count(*) FROM ({BUILD_TAXON_GRAPH_WEIGHTED_SQL})) AS n_pages
"""


def _ranked_listing(graph: str, n_expr: str) -> str:
    """20 rounds of the project's rule on a built graph, listed by rank (graph titles only)."""
    return f"""
WITH RECURSIVE g AS ({graph}),
     total AS (SELECT {n_expr} AS n),
     edges AS (SELECT title AS src, unnest(links) AS dst, 1.0 / len(links) AS w FROM g WHERE len(links) > 0),
     r(i, title, rank) AS (
        SELECT 0, title, rank FROM g
        UNION ALL
        SELECT i, title, sum(x) FROM (
            SELECT r.i + 1 AS i, e.dst AS title, 0.85 / (SELECT n FROM total) * r.rank * e.w AS x
            FROM r JOIN edges e ON e.src = r.title
            WHERE r.i < 20 AND e.dst IN (SELECT title FROM g)
            UNION ALL
            SELECT r.i + 1, r.title, 0.15 / (SELECT n FROM total) FROM r WHERE r.i < 20)
        GROUP BY i, title)
SELECT row_number() OVER (ORDER BY rank DESC, title) AS pos, title, rank FROM r WHERE i = 20
"""


TAXON_RANK_END_TO_END_SQL = _ranked_listing(BUILD_TAXON_GRAPH_SQL, "(SELECT count(*)::DOUBLE FROM g)")
WEIGHTED_TAXON_RANK_SQL = _ranked_listing(BUILD_TAXON_GRAPH_WEIGHTED_SQL, "(SELECT count(*)::DOUBLE FROM g)")

"""DuckDB SQL stating what the ranked-graph and search-state jobs return.

Views: ``graph_lines`` and ``search_lines``.
"""

ADJACENCY = r"'(?s)^([^\t]*)\t([^:]*):(.*)$'"
DECIMAL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _graph_rows(default_rank: float) -> str:
    return rf"""
SELECT file, "offset", title,
       coalesce(CASE WHEN regexp_matches(rank_text, {DECIMAL}) THEN try_cast(rank_text AS DOUBLE) END,
                {default_rank}) AS rank,
       list_filter(string_split(link_text, ' '), lambda x: x <> '') AS links
FROM (
  SELECT file, "offset",
         regexp_extract(line, {ADJACENCY}, 1) AS title,
         regexp_replace(regexp_extract(line, {ADJACENCY}, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rank_text,
         regexp_extract(line, {ADJACENCY}, 3) AS link_text
  FROM graph_lines WHERE regexp_matches(line, {ADJACENCY}))
"""


GRAPH_ROWS = _graph_rows(0.5)
LISTING_ROWS = _graph_rows(0.0)

READ_RANKED_GRAPH_SQL = GRAPH_ROWS

NODES = f"""
SELECT title, arg_min(rank, (file, "offset")) AS rank, arg_min(links, (file, "offset")) AS links
FROM ({GRAPH_ROWS}) GROUP BY title
"""

OUT_DEGREE_SQL = f"SELECT title, len(links)::BIGINT AS out_degree FROM ({NODES})"

RANK_CONTRIBUTIONS_SQL = f"""
WITH nodes AS ({NODES}), total AS (SELECT count(*)::DOUBLE AS n FROM nodes)
SELECT title AS src, unnest(links) AS dst, 0.85 / (SELECT n FROM total) * rank / len(links) AS contribution
FROM nodes WHERE len(links) > 0
"""


def _step(nodes_cte: str, n_expr: str, coef: str) -> str:
    """One round over a CTE ``nodes(title, rank, links)``: nodes get the teleport term, other targets do not."""
    return f"""
WITH nodes AS ({nodes_cte}),
     sums AS (SELECT dst, sum(c) AS s FROM (
        SELECT unnest(links) AS dst, {coef} * rank / len(links) AS c FROM nodes WHERE len(links) > 0)
        GROUP BY dst)
SELECT coalesce(nodes.title, sums.dst) AS title,
       CASE WHEN nodes.title IS NOT NULL THEN 0.15 / {n_expr} + coalesce(sums.s, 0) ELSE sums.s END AS rank,
       nodes.links
FROM nodes FULL OUTER JOIN sums ON nodes.title = sums.dst
"""


PAGERANK_STEP_SQL = _step(NODES, f"(SELECT count(*)::DOUBLE FROM ({NODES}))",
                          f"(0.85 / (SELECT count(*)::DOUBLE FROM ({NODES})))")


def _rounds(coef: str, rounds: int = 20) -> str:
    """``rounds`` rounds: a recursive CTE carries node ranks, the last round also scores other targets."""
    return f"""
WITH RECURSIVE nodes AS ({NODES}),
     total AS (SELECT count(*)::DOUBLE AS n FROM nodes),
     edges AS (SELECT title AS src, unnest(links) AS dst, 1.0 / len(links) AS w FROM nodes WHERE len(links) > 0),
     r(i, title, rank) AS (
        SELECT 0, title, rank FROM nodes
        UNION ALL
        SELECT i, title, sum(x) FROM (
            SELECT r.i + 1 AS i, e.dst AS title, {coef} * r.rank * e.w AS x
            FROM r JOIN edges e ON e.src = r.title
            WHERE r.i < {rounds - 1} AND e.dst IN (SELECT title FROM nodes)
            UNION ALL
            SELECT r.i + 1, r.title, 0.15 / (SELECT n FROM total) FROM r WHERE r.i < {rounds - 1})
        GROUP BY i, title),
     last AS (SELECT nodes.title, r.rank, nodes.links FROM r JOIN nodes USING (title) WHERE r.i = {rounds - 1})
SELECT * FROM ({_step("SELECT * FROM last", "(SELECT n FROM total)", coef)})
"""


PAGERANK_SQL = _rounds("(0.85 / (SELECT n FROM total))")
PAGERANK_STANDARD_SQL = _rounds("0.85")
PAGERANK_RESUME_SQL = PAGERANK_SQL

RANK_LISTING_SQL = f"""
SELECT row_number() OVER (ORDER BY rank DESC, title) AS pos, title, rank FROM ({LISTING_ROWS})
"""

SEARCH_ROWS = r"""
SELECT file, "offset", id,
       list_filter(string_split(nb, ','), lambda x: x <> '') AS neighbors,
       CASE WHEN regexp_matches(d, '^[0-9]+$') AND try_cast(d AS BIGINT) <= 2147483646 THEN d::INTEGER END AS distance,
       color, nullif(p, '') AS parent
FROM (
  SELECT file, "offset",
         regexp_extract(line, '(?s)^([^\t]*)\t([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)(\|.*)?$', 1) AS id,
         regexp_extract(line, '(?s)^([^\t]*)\t([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)(\|.*)?$', 2) AS nb,
         regexp_extract(line, '(?s)^([^\t]*)\t([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)(\|.*)?$', 3) AS d,
         regexp_extract(line, '(?s)^([^\t]*)\t([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)(\|.*)?$', 4) AS color,
         regexp_extract(line, '(?s)^([^\t]*)\t([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)(\|.*)?$', 5) AS p
  FROM search_lines
  WHERE regexp_matches(line, '(?s)^([^\t]*)\t([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)(\|.*)?$'))
WHERE color IN ('WHITE', 'GRAY', 'BLACK')
"""

READ_SEARCH_STATE_SQL = SEARCH_ROWS

STATE = f"SELECT id, neighbors, distance, color, parent FROM ({SEARCH_ROWS})"


def _expand(state: str) -> str:
    return f"""
SELECT id, neighbors, distance, CASE WHEN color = 'GRAY' THEN 'BLACK' ELSE color END AS color, parent FROM ({state})
UNION ALL
SELECT unnest(neighbors) AS id, []::VARCHAR[] AS neighbors, distance + 1 AS distance, 'GRAY' AS color, id AS parent
FROM ({state}) WHERE color = 'GRAY'
"""


EXPAND_FRONTIER_SQL = _expand(STATE)


def _merged(rows: str) -> str:
    """Merge rule in two steps: the least distance per id, then the least parent among rows at it."""
    return f"""
WITH rows AS ({rows}),
     best AS (SELECT id, min(distance) AS distance FROM rows GROUP BY id)
SELECT rows.id,
       coalesce(max(rows.neighbors) FILTER (WHERE len(rows.neighbors) > 0), []::VARCHAR[]) AS neighbors,
       any_value(best.distance) AS distance,
       CASE max(CASE rows.color WHEN 'BLACK' THEN 2 WHEN 'GRAY' THEN 1 ELSE 0 END)
            WHEN 2 THEN 'BLACK' WHEN 1 THEN 'GRAY' ELSE 'WHITE' END AS color,
       min(rows.parent) FILTER (WHERE rows.distance = best.distance) AS parent
FROM rows JOIN best USING (id) GROUP BY rows.id
"""


MERGE_SEARCH_STATE_SQL = _merged(STATE)
SEARCH_STEP_SQL = _merged(_expand(STATE))

GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE
links AS MATERIALIZED (SELECT title AS a, unnest(links) AS b FROM ({READ_RANKED_GRAPH_SQL})),
both_ways AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links),
parts(node, component) USING KEY (node) AS (
  SELECT node, node FROM (SELECT title AS node FROM ({READ_RANKED_GRAPH_SQL}) UNION SELECT b FROM links)
  UNION
  SELECT b, min(moved.component)
  FROM parts AS moved JOIN both_ways ON a = moved.node JOIN recurring.parts AS known ON known.node = b
  WHERE moved.component < known.component GROUP BY b)
SELECT node, component, count(*) OVER (PARTITION BY component) AS n_nodes FROM parts
"""

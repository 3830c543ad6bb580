"""DuckDB SQL stating what the word-count jobs return, over a view named ``corpus_lines``."""

TOKENS_SQL = r"""
SELECT file, "offset", unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY word"

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word) AS pos, word, n
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 100
"""

WORD_INDEX_SQL = f"""
SELECT word, file, count(*) AS n,
       count(*) * ln((SELECT count(DISTINCT file) FROM corpus_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM ({TOKENS_SQL}) GROUP BY word, file
"""

PHRASE_SEARCH_SQL = r"""
WITH lines AS (SELECT file, "offset", regexp_extract_all(line, '[^ \t\n\r\f]+') AS words FROM corpus_lines),
words AS (SELECT file, "offset", unnest(words) AS word, generate_subscripts(words, 1) AS i FROM lines),
places AS (
    SELECT file, "offset", row_number() OVER w - 1 AS word_no,
           word || ' ' || lead(word) OVER w AS two, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM words WINDOW w AS (PARTITION BY file ORDER BY "offset", i)
),
phrases AS (SELECT DISTINCT array_to_string(words, ' ') AS phrase FROM lines WHERE len(words) IN (2, 3))
SELECT phrase, file, word_no, "offset" FROM phrases JOIN places ON phrase = two
UNION ALL
SELECT phrase, file, word_no, "offset" FROM phrases JOIN places ON phrase = three
"""

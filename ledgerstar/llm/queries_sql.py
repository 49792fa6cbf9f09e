"""DuckDB reference queries for the results of ``queries`` that can be expressed in SQL."""

_WORDS = r"""
SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
       regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
FROM documents"""


def _repeated_words_sql(window: int) -> str:
    """Build SQL that flags each word of ``docs`` covered by a ``window``-word n-gram repeated within its ``scope``."""
    return f"""
    SELECT doc, place, word,
           bool_or(starts_repeat) OVER (PARTITION BY doc ORDER BY place ROWS {window - 1} PRECEDING) AS is_repeated
    FROM (
        SELECT *, sequence IS NOT NULL AND count(*) OVER (PARTITION BY scope, sequence) > 1 AS starts_repeat
        FROM (
            SELECT *, if(count(*) OVER ahead = {window}, md5(string_agg(word, ' ') OVER ahead), NULL) AS sequence
            FROM (SELECT doc, scope, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
            WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND {window - 1} FOLLOWING)
        )
    )"""


REPEATED_PASSAGES = f"""
WITH docs AS MATERIALIZED (SELECT *, 0 AS scope FROM ({_WORDS}))
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_repeated) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_repeated), '')) AS kept_sha256
FROM (SELECT doc, doc_id FROM docs) LEFT JOIN ({_repeated_words_sql(35)}) USING (doc) GROUP BY doc, doc_id"""

QUALITY_COUNTS = rf"""
WITH docs AS MATERIALIZED (
    SELECT *, doc AS scope, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
           AS lines
    FROM ({_WORDS})
), repeats AS (SELECT doc, count(*) AS repeated FROM ({_repeated_words_sql(3)}) WHERE is_repeated GROUP BY doc)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc)"""

SECRET_COUNTS = """
SELECT doc_id,
       len([value FOR value IN regexp_extract_all(
           body, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
       ) IF length(value) >= 12]) AS n_assign,
       len([run FOR run IN regexp_extract_all(body, 'AKIA[A-Z0-9]+') IF length(run) >= 18]) AS n_access,
       len([run FOR run IN regexp_extract_all(body, '[0-9a-f]+') IF length(run) >= 16]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)"""

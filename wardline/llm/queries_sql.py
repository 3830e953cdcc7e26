"""Simple DuckDB reference queries for the results in ``queries`` that SQL can express."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EMBEDDING_CLASSES = """
WITH RECURSIVE usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
          AND len([x FOR x IN embedding IF x <> 0]) > 0),
    links AS (
        SELECT a.vec_id, b.vec_id AS other FROM usable a, usable b
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95),
    reached AS (
        SELECT vec_id, vec_id AS other FROM embeddings
        UNION
        SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id"""

STRUCTURE_COUNTS = rf"""
WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words,
               [line FOR line IN string_split(coalesce(text, ''), chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
               FROM texts),
    windows AS (
        SELECT doc_id, place,
               word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS gram
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
    repeated AS (FROM windows WHERE gram NOTNULL
                 QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1),
    covered AS (SELECT doc_id, count(DISTINCT place + step) AS repeats
                FROM repeated, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""

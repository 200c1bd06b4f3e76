"""DuckDB SQL reference implementations of selected corpus queries, for independent validation. Not optimised."""

from martwright.llm import queries

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

QUALITY_VERDICTS = rf"""
WITH parts AS (
    SELECT row_number() OVER () AS row_no, doc_id, lang, source, coalesce(text, '') AS text, {_WORDS_EXPR} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_zip(words, words[2:], words[3:], true)) AS spelled
    FROM parts
), repeats AS (
    SELECT row_no, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, spelled) > 1), range(3) AS steps(step)
    GROUP BY row_no
), counts AS (
    SELECT row_no, doc_id, lang, source, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats.n_repeat_words, 0) AS repeated,
           len(lines) AS n_lines, len(regexp_extract_all(text, '\p{{Lu}}')) AS n_capitals,
           n_words < 50 OR 100 * repeated > 50 * n_words AS base_failed
    FROM parts LEFT JOIN repeats USING (row_no)
), signals AS (
    SELECT row_no, lang, source, base_failed, unnest(range(5)) AS place,
           unnest(['word_length', 'symbols', 'capitals', 'repeated_lines', 'repeated_words']) AS rule,
           unnest([0.5, 0.01, 0.05, 0.15, 0.15])::DOUBLE AS least_spread,
           unnest([word_chars / n_words, n_symbols / word_chars, n_capitals / word_chars, n_dup_lines / n_lines,
                   repeated / n_words]) AS value
    FROM counts WHERE n_words > 0
), sketched AS (
    SELECT *, 1.01::DOUBLE / 0.99 AS growth,
           IF(base_failed, NULL, 2 * pow(growth, ceil(log(growth, greatest(value, 1e-6)))) / (1 + growth)) AS rounded
    FROM signals
), usual AS (
    SELECT *, CASE WHEN count(rounded) OVER own = 0 THEN NULL
                   WHEN count(rounded) OVER own >= 30 THEN quantile_disc(rounded, [0.25, 0.75]) OVER own
                   WHEN count(rounded) OVER of_language >= 30 THEN quantile_disc(rounded, [0.25, 0.75]) OVER of_language
                   ELSE quantile_disc(rounded, [0.25, 0.75]) OVER (PARTITION BY rule) END AS quartiles
    FROM sketched WINDOW own AS (PARTITION BY rule, lang, source), of_language AS (PARTITION BY rule, lang)
), failures AS (
    SELECT row_no, string_agg(rule, ',' ORDER BY place) AS rules
    FROM (SELECT *, 3 * greatest(quartiles[2] - quartiles[1], least_spread) AS reach FROM usual)
    WHERE value > quartiles[2] + reach OR rule = 'word_length' AND value < quartiles[1] - reach
    GROUP BY row_no
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeated AS n_repeat_words, base_failed,
       NOT base_failed AND rules IS NULL AS kept, coalesce(rules, '') AS failed_rules
FROM counts LEFT JOIN failures USING (row_no)
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[start:start + 4], ' ')
                                  FOR start IN generate_series(1, greatest(len(words) - 4, sign(len(words))))]) AS own
    FROM (SELECT doc_id, {_WORDS_EXPR} AS words
          FROM (SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
                FROM documents))
), shingles AS (
    SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS node, b.doc_id AS other FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY node, other, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (node)
)
SELECT doc_id, len(own) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(node) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector, len(embedding) AS width FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = width AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id AS node, b.vec_id AS other FROM usable AS a JOIN usable AS b USING (label, width)
    WHERE node <> other AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached(vec_id, node) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, other FROM reached JOIN links USING (node)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links, component_id,
       vec_id = component_id AS kept
FROM (SELECT vec_id, min(node) AS component_id FROM reached GROUP BY vec_id)
"""

STATEMENTS = {
    queries.quality_verdicts: QUALITY_VERDICTS,
    queries.near_duplicate_documents: NEAR_DUPLICATE_DOCUMENTS,
    queries.near_duplicate_embeddings: NEAR_DUPLICATE_EMBEDDINGS,
}

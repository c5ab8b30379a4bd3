"""DuckDB SQL reference implementations of selected queries, written for clarity rather than scale."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

DEDUPLICATED_SUBSTRINGS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, if(place + 34 <= n_words, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place AS first_place, max(place) OVER ahead AS last_place, list(line) OVER ahead AS run
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING)
), runs AS (
    SELECT * FROM windows WHERE len(run) = 2
    UNION ALL
    SELECT doc_id, first_place, first_place, run[:1] FROM windows
), later AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_place) > 1
), judged AS (
    SELECT *, EXISTS (FROM later WHERE doc_id = lines.doc_id AND place BETWEEN first_place AND last_place) AS removed
    FROM lines
)
SELECT
    doc_id,
    count(line) AS n_lines,
    count(*) FILTER (removed) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

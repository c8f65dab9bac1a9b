"""Brute-force DuckDB SQL reference implementations of the exact corpus jobs."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _build_similarity_groups_sql(words: int, percent: int, extra_column: str) -> str:
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER text" for offset in range(1, words)
    )
    return rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, {lead_exprs}) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - {words - 1}, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other, 2 * common = a.n_shingles + b.n_shingles AS equal
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= {percent} * (a.n_shingles + b.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM worded
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, {extra_column}
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


NEAR_DUPLICATE_GROUPS = _build_similarity_groups_sql(
    5, 85, "doc_id = min(reached) AS kept"
)
_FIRST_DUPLICATE_ID = (
    "coalesce((SELECT min(other) FROM links WHERE one = doc_id AND equal), doc_id)"
)
SIMILAR_DOCUMENT_GROUPS = _build_similarity_groups_sql(
    3, 90, f"{_FIRST_DUPLICATE_ID} AS copy_of"
)

TOP_INNER_PRODUCTS = """
WITH quantised AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM quantised q JOIN quantised c ON len(q.v) = len(c.v) AND q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
              unnest(regexp_split_to_array({_LOWER}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang,
              unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
          FROM pieces, range(1, 4) sizes(size))
    GROUP BY ALL
), candidates AS (
    FROM counts WHERE len(words) > 1 AND f >= 10
), cuts AS (
    SELECT c.lang, c.words, c.f AS a, one.f AS l, other.f AS r, k,
        (1000000::HUGEINT * c.f * c.f // (one.f::HUGEINT * other.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts one ON one.lang = c.lang AND one.words = c.words[:k]
    JOIN counts other ON other.lang = c.lang AND other.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), inside AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM candidates WHERE len(words) = 3
), standing AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM cuts
    ANTI JOIN inside ON inside.lang = cuts.lang AND inside.words = cuts.words AND 100 * f >= 50 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score, k
FROM standing
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

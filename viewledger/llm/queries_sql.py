"""Brute-force DuckDB reference implementations of the queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

_FINITE_VECTORS = """
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) > 0
        AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"""

# Transitive closure of `links`: pairs each linked `node` with every node reachable from it.
_REACH = """
    SELECT node, other FROM links
    UNION
    SELECT reach.node, links.other FROM reach JOIN links ON links.node = reach.other"""

EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE finite AS ({_FINITE_VECTORS}),
usable AS MATERIALIZED (SELECT * FROM finite WHERE len(list_filter(vector, lambda x: x != 0)) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id AS node, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
),
reach AS ({_REACH})
SELECT vec_id,
    (SELECT count(*) FROM links WHERE node = vec_id) AS n_links,
    least(vec_id, (SELECT min(other) FROM reach WHERE node = vec_id)) AS component_id,
    NOT EXISTS (SELECT 1 FROM reach WHERE node = vec_id AND other < vec_id) AS kept
FROM embeddings"""

NEAREST_VECTORS = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, list_transform(vector, lambda x: floor(1024 * x)) AS point
    FROM ({_FINITE_VECTORS})
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.point, c.point)::BIGINT AS score
    FROM points q JOIN points c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 10"""

_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

JACCARD_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_ASCII_LOWER)} AS words FROM documents),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS node, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reach AS ({_REACH})
SELECT doc_id,
    coalesce(size, 0) AS n_shingles,
    least(doc_id, (SELECT min(other) FROM reach WHERE node = doc_id)) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id)"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
),
passages AS (
    SELECT *, CASE WHEN place + 12 <= n THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM passages
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS cut
    FROM judged
)
SELECT doc_id,
    count(word) AS n_words,
    count(word) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id"""

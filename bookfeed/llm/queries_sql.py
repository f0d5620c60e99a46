"""DuckDB reference SQL for some of :mod:`bookfeed.llm.queries`. Searches are brute force, so use small tables only."""

_FINITE_VECTORS_CTE = """
finite AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)"""

# Requires a preceding ``links(node, other)`` CTE that contains each edge in both directions.
_CONNECTED_COMPONENTS_CTE = """
reachable(node, other) AS (
    FROM links
    UNION
    SELECT reachable.node, links.other FROM reachable JOIN links ON links.node = reachable.other
),
components AS (SELECT node, min(other) AS smallest FROM reachable GROUP BY node)"""

TOP_INNER_PRODUCTS = f"""
WITH {_FINITE_VECTORS_CTE},
quantized AS (SELECT vec_id, list_transform(vector, lambda x: floor(1024 * x)) AS vector FROM finite),
scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM quantized AS asked JOIN quantized AS found ON found.vec_id <> asked.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE {_FINITE_VECTORS_CTE},
directed AS (FROM finite WHERE list_inner_product(vector, vector) > 0),
links AS (
    SELECT a.vec_id AS node, b.vec_id AS other
    FROM directed AS a JOIN directed AS b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),
{_CONNECTED_COMPONENTS_CTE}
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
    coalesce(smallest, vec_id) AS component_id,
    coalesce(smallest, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN components ON components.node = vec_id
"""

TEXT_DUPLICATES = rf"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest(list_transform(range(greatest(len(words) - 3, 1)), lambda n: words[n + 1:n + 4])) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS node, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
{_CONNECTED_COMPONENTS_CTE}
SELECT
    doc_id,
    coalesce(sizes.size, 0) AS n_shingles,
    coalesce(smallest, doc_id) AS component_id,
    coalesce(smallest, doc_id) = doc_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON components.node = doc_id
"""

INFILLING_DIGESTS = """
WITH drawn AS (
    SELECT
        doc_id,
        coalesce(text, '') AS text,
        length(coalesce(text, '')) AS n,
        list_transform([1, 9, 17, 25], lambda place: ('0x' || substr(sha256('1:' || doc_id), place, 8))::BIGINT) AS h
    FROM documents
),
cut AS (
    SELECT
        *,
        least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE
            WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
),
marked AS (
    SELECT *, '<P>' || text[:low] AS prefix, '<M>' || text[low + 1:high] AS middle, '<S>' || text[high + 1:] AS suffix
    FROM cut
)
SELECT
    doc_id,
    n,
    form,
    if(form = 'plain', NULL, low) AS prefix_chars,
    if(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(
        CASE form WHEN 'psm' THEN prefix || suffix || middle WHEN 'spm' THEN suffix || prefix || middle ELSE text END
    ) AS output_sha256,
    sha256(text) AS restored_sha256
FROM marked
"""

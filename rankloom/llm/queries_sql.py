"""DuckDB reference queries for the corpus reports that have exactly one correct result."""

from string import ascii_lowercase, ascii_uppercase

_CONNECTED_COMPONENTS_CTE = """
reachable(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT links.id, reachable.other FROM reachable JOIN links ON links.other = reachable.id
),
components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id)
"""

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id AS id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents
),
split AS (SELECT id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
items AS (
    SELECT id, list_distinct(
        [array_to_string(words[i + 1:i + 4], ' ') FOR i IN range(greatest(len(words) - 3, least(len(words), 1)))]
    ) AS shingles
    FROM split
),
postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM items),
links AS (
    SELECT a.id, b.id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
{_CONNECTED_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM items JOIN components USING (id)
"""

EMBEDDING_CLASSES = f"""
WITH RECURSIVE
items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM items WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.id != b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
),
{_CONNECTED_COMPONENTS_CTE}
SELECT
    id AS vec_id,
    (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
    component_id,
    id = component_id AS kept
FROM components
"""

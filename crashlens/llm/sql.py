"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

# Compares all pairs, so use only on small tables. The projection passes target 99% edge recall.
EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), reach AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reach.vec_id, links.other FROM reach JOIN links ON links.vec_id = reach.other
), components AS (
    SELECT vec_id, min(other) AS component_id FROM reach GROUP BY vec_id
), degrees AS (
    SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN degrees USING (vec_id)
"""

-- Cosine of every pair among the ten smallest doc ids; NULL for a zero vector.
WITH f AS (SELECT doc_id, CAST(embedding AS DOUBLE[]) AS e FROM notes ORDER BY doc_id LIMIT 10)
SELECT a.doc_id AS doc_a, b.doc_id AS doc_b,
       CASE WHEN list_dot_product(a.e, a.e) > 0 AND list_dot_product(b.e, b.e) > 0
            THEN list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) END AS cosine
FROM f a JOIN f b ON a.doc_id < b.doc_id

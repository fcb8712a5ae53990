-- Exact top-10 notes per question by cosine rounded to 6 places, ties to the lower doc id.
WITH n AS (SELECT doc_id, embedding FROM notes WHERE list_dot_product(embedding, embedding) > 0),
q AS (SELECT query_id, embedding FROM questions WHERE list_dot_product(embedding, embedding) > 0),
s AS (SELECT q.query_id, n.doc_id,
        round(list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(n.embedding AS DOUBLE[]))
              / (sqrt(list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[])))
                 * sqrt(list_dot_product(CAST(n.embedding AS DOUBLE[]), CAST(n.embedding AS DOUBLE[])))), 6) AS score
      FROM q CROSS JOIN n),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank FROM s)
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM r WHERE rank <= 10

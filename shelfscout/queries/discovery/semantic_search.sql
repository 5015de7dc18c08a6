WITH {{export_report}},
vectors AS (
    SELECT product_id, query_id, embedding::DOUBLE[] AS vector
    FROM (FROM product_vectors UNION ALL BY NAME FROM vector_queries)
    WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
scored AS (
    SELECT asked.query_id, product_id, round(list_cosine_similarity(asked.vector, offered.vector), 9) AS similarity,
        business_action_flag, discounted_price
    FROM report JOIN vectors AS offered USING (product_id),
        (SELECT query_id, vector FROM vectors WHERE query_id IS NOT NULL) AS asked
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, product_id))::INTEGER AS result_rank,
    product_id, similarity, business_action_flag, discounted_price
FROM scored QUALIFY result_rank <= 10

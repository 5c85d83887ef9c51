WITH cells AS (
    SELECT vec_id, label AS gold, generate_subscripts(embedding, 1) AS place,
           unnest(embedding)::DOUBLE AS amount
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), means AS (
    SELECT gold AS label, place, avg(amount) AS mean FROM cells WHERE gold IS NOT NULL GROUP BY ALL
), tied AS (
    SELECT vec_id, gold, label, sum(abs(amount - mean)) AS distance
    FROM cells JOIN means USING (place)
    GROUP BY vec_id, gold, label
    QUALIFY distance <= min(distance) OVER (PARTITION BY vec_id) * (1 + 1e-9)
)
SELECT vec_id, min(label) AS prediction, gold, arg_min(distance, label) AS error FROM tied GROUP BY ALL

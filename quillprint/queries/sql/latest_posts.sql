-- The archived row of each post's latest fetch.
SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1

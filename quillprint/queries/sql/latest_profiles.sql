-- The archived row of each account's latest lookup.
SELECT * FROM profiles QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1

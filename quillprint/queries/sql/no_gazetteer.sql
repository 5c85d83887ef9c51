-- A gazetteer without names.
SELECT 0 AS entry_id, [''] AS phrase WHERE false

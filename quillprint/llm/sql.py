"""DuckDB SQL reference implementations of selected reports, used by tests to verify results."""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), repeated AS (
    SELECT line_key, max(doc_id) AS owner
    FROM keyed
    WHERE length(line_key) >= 40
    GROUP BY line_key
    HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (owner != doc_id) AS n_dropped,
       sha256(coalesce(
           string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(owner, doc_id) = doc_id), ''
       )) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (line_key)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item, text FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark)
), windows AS (
    SELECT item, least(len(words), 10) AS width,
           unnest([array_to_string(words[p + 1 : p + 10], ' ')
                   FOR p IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM texts
    WHERE item IS NOT NULL AND len(words) > 0
), tokens AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
    WHERE doc_id IS NOT NULL
), runs AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM tokens
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS hit
    FROM (SELECT doc_id, place, width, array_to_string(ahead[1 : width], ' ') AS phrase
          FROM runs, (SELECT DISTINCT width FROM windows))
    JOIN windows USING (phrase, width)
), totals AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, count(DISTINCT item) AS hit_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
       coalesce(hit_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
"""

INFILLING_EXAMPLES = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || sha256('7:' || doc_id)[i : i + 7])::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
), parted AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(lines[1 : low], ''), '') AS head,
           coalesce(array_to_string(lines[low + 1 : high], ''), '') AS middle,
           coalesce(array_to_string(lines[high + 1 : n], ''), '') AS tail,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM parted
"""

-- uses: latest_posts
WITH RECURSIVE links AS (
    SELECT child.id, parent.id AS parent_id
    FROM latest_posts AS child
    LEFT JOIN latest_posts AS parent
        ON parent.id = nullif(child.in_reply_to_status_id, 0) AND parent.id < child.id
), walk AS (
    SELECT id AS post_id, id AS root_id, 0 AS depth FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT id, root_id, depth + 1 FROM walk JOIN links ON parent_id = post_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM walk

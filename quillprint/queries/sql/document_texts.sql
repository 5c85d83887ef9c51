-- Each document as the one post of an author of its own.
SELECT doc_id AS post_id, doc_id AS user_id, text FROM documents

-- Groups of documents whose texts are equal without white space, and which one stays.
WITH bodies AS (
    SELECT doc_id, coalesce(length(text), 0) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS body
    FROM documents
), ranked AS (
    SELECT doc_id, body,
           first_value(doc_id) OVER (PARTITION BY body ORDER BY chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY body) AS group_size
    FROM bodies
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256
FROM ranked

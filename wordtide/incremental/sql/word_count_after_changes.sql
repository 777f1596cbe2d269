WITH
edits AS (
    SELECT post_id, last(coalesce(new_text, '') ORDER BY changed_at, change_id) AS new_text
    FROM post_changes
    WHERE change_kind = 'edit'
    GROUP BY post_id
),
changed_feed AS (
    SELECT post_id, regexp_extract_all(coalesce(new_text, post_text), '[^ \t-\r]+') AS word_list
    FROM feed LEFT JOIN edits USING (post_id)
    WHERE post_id NOT IN (SELECT post_id FROM post_changes WHERE change_kind = 'delete')
)
SELECT word, count(*) AS cnt FROM (SELECT unnest(word_list) AS word FROM changed_feed) GROUP BY word

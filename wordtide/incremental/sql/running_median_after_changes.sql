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
SELECT post_id, old_median, new_median
FROM (SELECT post_id, median(unique_words) OVER (ORDER BY post_id) AS old_median FROM lengths)
FULL JOIN (
    SELECT post_id, median(len(list_distinct(word_list))) OVER (ORDER BY post_id) AS new_median
    FROM changed_feed
    WHERE len(word_list) > 0
) USING (post_id)

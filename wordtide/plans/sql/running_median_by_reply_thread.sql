WITH RECURSIVE
links AS (
    SELECT post_id, reply_to_id FROM feed WHERE reply_to_id < post_id AND reply_to_id IN (SELECT post_id FROM feed)
),
threads AS (
    SELECT post_id, post_id AS root_id, 0::BIGINT AS depth FROM feed ANTI JOIN links USING (post_id)
    UNION ALL
    SELECT links.post_id, root_id, depth + 1 FROM threads JOIN links ON links.reply_to_id = threads.post_id
)
SELECT
    post_id, root_id, depth, median(unique_words) OVER (PARTITION BY root_id ORDER BY post_id) AS running_median
FROM threads JOIN lengths USING (post_id)

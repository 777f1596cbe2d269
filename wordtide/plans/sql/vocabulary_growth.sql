WITH debuts AS (
    SELECT post_id, count(*) AS debuts FROM (SELECT min(post_id) AS post_id FROM tokens GROUP BY word) GROUP BY ALL
)
SELECT
    post_id, coalesce(debuts, 0) AS new_words, (sum(words) OVER so_far)::BIGINT AS total_words,
    (sum(debuts) OVER so_far)::BIGINT AS vocabulary
FROM lengths LEFT JOIN debuts USING (post_id)
WINDOW so_far AS (ORDER BY post_id)

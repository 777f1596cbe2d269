WITH
daily AS (SELECT post_date, word, count(DISTINCT post_id) AS posts FROM tokens GROUP BY ALL),
compared AS (
    SELECT today.*, coalesce(eve.posts, 0) AS previous_posts, (today.posts + 10) / (previous_posts + 10) AS growth
    FROM daily AS today
    LEFT JOIN daily AS eve ON eve.word = today.word AND eve.post_date = today.post_date - 1
    WHERE today.post_date - 1 IN (SELECT post_date FROM daily)
)
SELECT
    post_date, row_number() OVER (PARTITION BY post_date ORDER BY growth DESC, word) AS word_rank,
    word, posts, previous_posts, growth
FROM compared
WHERE growth > 1
QUALIFY word_rank <= 10

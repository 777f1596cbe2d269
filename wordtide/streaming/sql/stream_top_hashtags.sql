SELECT
    post_date, row_number() OVER (PARTITION BY post_date ORDER BY posts DESC, hashtag) AS tag_rank,
    hashtag, posts
FROM (
    SELECT post_date, word AS hashtag, count(DISTINCT post_id) AS posts
    FROM tokens
    WHERE post_date IS NOT NULL AND word LIKE '#_%'
    GROUP BY ALL
)
QUALIFY tag_rank <= 10

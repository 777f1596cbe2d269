SELECT
    word, count(*) AS cnt, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS authors,
    make_timestamp(min(posted_us)) AS first_posted_at, make_timestamp(max(posted_us)) AS last_posted_at
FROM tokens
GROUP BY word

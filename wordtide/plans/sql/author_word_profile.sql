WITH
everyone AS (SELECT user_id FROM feed WHERE user_id IS NOT NULL UNION SELECT user_id FROM post_authors),
of_posts AS (
    SELECT user_id, count(*) AS posts, sum(words)::BIGINT AS words, median(unique_words) AS median_unique_words
    FROM lengths
    GROUP BY user_id
),
of_words AS (
    SELECT user_id, count(*) AS vocabulary, first(word ORDER BY cnt DESC, word) AS top_word
    FROM (SELECT user_id, word, count(*) AS cnt FROM tokens GROUP BY ALL)
    GROUP BY user_id
)
SELECT
    user_id, handle, coalesce(posts, 0) AS posts, coalesce(words, 0) AS words,
    coalesce(vocabulary, 0) AS vocabulary, median_unique_words, top_word
FROM everyone
LEFT JOIN post_authors USING (user_id)
LEFT JOIN of_posts USING (user_id)
LEFT JOIN of_words USING (user_id)

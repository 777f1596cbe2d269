SELECT hashtag, sum(cnt)::BIGINT AS cnt, count(*) AS posts, median(unique_words) AS median_unique_words
FROM (SELECT post_id, word AS hashtag, count(*) AS cnt FROM tokens WHERE word LIKE '#_%' GROUP BY ALL)
JOIN lengths USING (post_id)
GROUP BY hashtag

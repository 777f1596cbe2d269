SELECT post_id, word, cnt, (sum(cnt) OVER (PARTITION BY word ORDER BY post_id))::BIGINT AS running_cnt
FROM (SELECT post_id, word, count(*) AS cnt FROM tokens GROUP BY ALL)

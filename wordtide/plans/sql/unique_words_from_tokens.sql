SELECT id, count(DISTINCT word) AS cnt FROM post_words GROUP BY id

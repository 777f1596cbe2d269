SELECT
    post_date, lang, row_number() OVER (PARTITION BY post_date, lang ORDER BY cnt DESC, word) AS word_rank,
    word, cnt
FROM (SELECT post_date, lang, word, count(*) AS cnt FROM tokens WHERE post_date IS NOT NULL GROUP BY ALL)
QUALIFY word_rank <= 20

SELECT word, cnt, count(*) OVER ranked AS word_rank, sum(cnt) OVER ranked / sum(cnt) OVER () AS coverage
FROM word_counts
WINDOW ranked AS (ORDER BY cnt DESC, word)

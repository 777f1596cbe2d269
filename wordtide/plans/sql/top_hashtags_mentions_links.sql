WITH marked AS (
    SELECT *, CASE
        WHEN word LIKE '#_%' THEN 'hashtag'
        WHEN word LIKE '@_%' THEN 'mention'
        WHEN word LIKE 'http://_%' OR word LIKE 'https://_%' THEN 'link'
    END AS kind
    FROM word_counts
)
SELECT
    kind, row_number() OVER (PARTITION BY kind ORDER BY cnt DESC, word) AS word_rank, word, cnt,
    cnt / sum(cnt) OVER (PARTITION BY kind) AS kind_share
FROM marked
WHERE kind IS NOT NULL
QUALIFY word_rank <= 100

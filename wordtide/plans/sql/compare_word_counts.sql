WITH counts AS (
    SELECT word, coalesce(live.cnt, 0) AS feed_cnt, coalesce(archive.cnt, 0) AS archive_cnt
    FROM word_counts AS live
    FULL JOIN (SELECT word, count(*) AS cnt FROM post_words GROUP BY word) AS archive USING (word)
)
SELECT
    *,
    ((feed_cnt + 1) / sum(feed_cnt + 1) OVER ()) / ((archive_cnt + 1) / sum(archive_cnt + 1) OVER ())
        AS rate_ratio
FROM counts

SELECT post_id, lang, median(unique_words) OVER (PARTITION BY lang ORDER BY post_id) AS running_median
FROM lengths

SELECT
    post_id,
    quantile_cont(unique_words, 0.25) OVER so_far AS p25,
    quantile_cont(unique_words, 0.5) OVER so_far AS p50,
    quantile_cont(unique_words, 0.75) OVER so_far AS p75,
    quantile_cont(unique_words, 0.99) OVER so_far AS p99
FROM lengths
WINDOW so_far AS (ORDER BY post_id)

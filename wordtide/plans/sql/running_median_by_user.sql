SELECT post_id, user_id, count(*) OVER so_far AS seq_no, median(unique_words) OVER so_far AS running_median
FROM lengths
WHERE user_id IS NOT NULL AND posted_us IS NOT NULL
WINDOW so_far AS (PARTITION BY user_id ORDER BY posted_us, post_id)

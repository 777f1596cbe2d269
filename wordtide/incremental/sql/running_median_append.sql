SELECT post_id, count(*) OVER so_far AS seq_no, median(unique_words) OVER so_far AS running_median
FROM lengths
WINDOW so_far AS (ORDER BY received_us, post_id)

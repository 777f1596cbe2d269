WITH series AS (
    SELECT post_id, count(*) OVER so_far AS seq_no, median(unique_words) OVER so_far AS running_median
    FROM lengths
    WINDOW so_far AS (ORDER BY post_id)
)
SELECT post_id, seq_no, lag(running_median) OVER (ORDER BY post_id) AS previous_median, running_median
FROM series
QUALIFY running_median IS DISTINCT FROM previous_median

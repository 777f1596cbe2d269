SELECT post_id, median(unique_words) OVER (ORDER BY post_id ROWS 499 PRECEDING) AS moving_median FROM lengths

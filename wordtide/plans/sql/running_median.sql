SELECT post_id, unique_words, median(unique_words) OVER (ORDER BY post_id) AS running_median FROM lengths

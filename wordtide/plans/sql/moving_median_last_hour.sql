SELECT post_id, count(*) OVER past_hour AS posts, median(unique_words) OVER past_hour AS moving_median
FROM lengths
WHERE posted_us IS NOT NULL
WINDOW past_hour AS (ORDER BY posted_us RANGE 3599999999 PRECEDING)

SELECT DISTINCT
    post_date, count(*) OVER that_day AS posts, median(unique_words) OVER that_day AS day_median,
    median(unique_words) OVER (ORDER BY post_date) AS median_to_date
FROM lengths
WHERE post_date IS NOT NULL
WINDOW that_day AS (PARTITION BY post_date)

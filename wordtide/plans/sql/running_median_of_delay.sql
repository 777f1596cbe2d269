SELECT
    post_id, received_us - posted_us AS delay_us,
    median(received_us - posted_us) OVER (ORDER BY received_us, post_id) AS running_median
FROM feed
WHERE posted_us IS NOT NULL

SELECT
    time_bucket(INTERVAL 15 MINUTE, make_timestamp(posted_us)) - to_minutes(minutes_back) AS window_start,
    count(*) AS posts, median(unique_words) AS median_unique_words
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM lengths)
WHERE abs(received_us - posted_us) <= 24 * 3600000000
GROUP BY ALL

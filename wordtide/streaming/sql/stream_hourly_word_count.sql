SELECT date_trunc('hour', make_timestamp(posted_us)) AS hour_start, word, count(*) AS cnt
FROM tokens
WHERE abs(received_us - posted_us) <= 3600000000
GROUP BY ALL

SELECT word, post_id, make_timestamp(received_us) AS received_at
FROM (SELECT DISTINCT word, post_id, received_us FROM tokens)
QUALIFY rank() OVER (PARTITION BY word ORDER BY received_us, post_id) = 1

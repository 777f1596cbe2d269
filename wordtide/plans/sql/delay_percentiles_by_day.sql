SELECT
    received_date, len(delays) AS posts,
    delays[(50 * posts + 99) // 100] AS p50_us,
    delays[(90 * posts + 99) // 100] AS p90_us,
    delays[(99 * posts + 99) // 100] AS p99_us,
    delays[posts] AS p100_us
FROM (
    SELECT make_timestamp(received_us)::DATE AS received_date, list_sort(list(received_us - posted_us)) AS delays
    FROM feed
    WHERE posted_us IS NOT NULL
    GROUP BY ALL
)

SELECT term_id, term, count(post_id) AS cnt, count(DISTINCT post_id) AS posts
FROM tracked_terms
LEFT JOIN tokens ON word = term AND posted_us IS NOT NULL
    AND coalesce(epoch_us(active_from) <= posted_us, true)
    AND coalesce(posted_us < epoch_us(active_until), true)
GROUP BY ALL

SELECT
    post_id, length(offenders) AS non_ascii_chars, strpos(post_text, offenders[1]) AS first_position,
    unicode(offenders)::BIGINT AS first_code_point
FROM (SELECT *, regexp_replace(post_text, '[\x00-\x7F]', '', 'g') AS offenders FROM feed)
WHERE offenders <> ''

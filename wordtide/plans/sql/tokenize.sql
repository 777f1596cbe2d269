SELECT post_id AS id, word FROM tokens

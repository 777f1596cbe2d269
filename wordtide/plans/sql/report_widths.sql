SELECT coalesce(max(length(word)), 0) AS wl, coalesce(length(max(cnt)::VARCHAR), 0) AS cl FROM word_counts

SELECT count(*) AS posts, median(unique_words) AS final_median FROM lengths HAVING count(*) > 0

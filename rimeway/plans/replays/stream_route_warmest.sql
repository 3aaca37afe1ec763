-- uses: warmest_stop_same_day
SELECT * FROM warmest_stop_same_day

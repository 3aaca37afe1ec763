-- uses: winning_station_entries
SELECT * EXCLUDE (entry_pos) FROM winning_station_entries

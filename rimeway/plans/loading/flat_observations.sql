-- uses: dated_entries
SELECT * EXCLUDE (observations), generate_subscripts(observations, 1) - 1 AS obs_pos,
       unnest(observations, recursive := true)
FROM dated_entries

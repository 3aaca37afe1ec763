-- uses: winning_observations
SELECT sourceid, datek, timek, value, unit FROM winning_observations

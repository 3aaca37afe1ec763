-- uses: winning_observations
SELECT sourceid, datek, timek, value, unit, payload_id FROM winning_observations

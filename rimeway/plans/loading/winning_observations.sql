-- uses: good_observations
SELECT *
FROM good_observations
QUALIFY row_number() OVER (PARTITION BY sourceid, moment ORDER BY payload_id, entry_pos, obs_pos) = 1

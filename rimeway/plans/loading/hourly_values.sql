-- The readings that have a value.
-- uses: winning_observations
SELECT sourceid, moment, datek, timek, value FROM winning_observations WHERE value IS NOT NULL

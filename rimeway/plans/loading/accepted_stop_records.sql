-- The records behind the rows of the stop dimension, repeats included.
-- uses: stop_dimension
SELECT stop_id, bkey FROM keyed_stop_records WHERE bkey IN (SELECT bkey FROM stop_dimension)

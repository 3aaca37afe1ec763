-- uses: hourly_values
SELECT r.sourceid, r.datek, r.timek, r.value, count(*)::INT AS history_hours,
       round(avg(h.value), 9) AS history_mean, round(stddev_samp(h.value), 9) AS history_stddev
FROM hourly_values r
JOIN hourly_values h
  ON h.sourceid = r.sourceid AND date_diff('hour', h.moment, r.moment) BETWEEN 1 AND 24
GROUP BY r.sourceid, r.datek, r.timek, r.value
HAVING count(*) >= 12
   AND round(abs(r.value - avg(h.value)), 6) > greatest(5, round(3 * stddev_samp(h.value), 6))

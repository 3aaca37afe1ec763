-- uses: hourly_values, nearest_station
SELECT bkey, kdate, ktime, best.sourceid AS weatherskey, best.distance, best.value AS temperatur,
       best.sourceid <> own.sourceid AS fallback
FROM (
    SELECT bkey, datek AS kdate, timek AS ktime,
           min({'distance': distance, 'entry_no': entry_no, 'sourceid': sourceid, 'value': value}) AS best
    FROM planar_distances JOIN hourly_values USING (sourceid)
    WHERE sourceid IN (SELECT station_id FROM station_allowlist)
    GROUP BY ALL
)
JOIN nearest_station own USING (bkey)

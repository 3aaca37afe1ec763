-- uses: hourly_values, positioned_stations
SELECT r.sourceid, r.datek, r.timek, r.value, count(*)::INT AS neighbours,
       median(n.value) AS neighbour_median
FROM (
    SELECT a.id AS station, b.id AS neighbour
    FROM positioned_stations a JOIN positioned_stations b ON a.id <> b.id
    WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180
      AND abs(b.latitude) <= 90 AND abs(b.longitude) <= 180
      AND sin(radians(a.latitude - b.latitude) / 2) ^ 2
          + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * sin(radians(a.longitude - b.longitude) / 2) ^ 2 <= sin(5 / 6371 / 2) ^ 2
)
JOIN hourly_values r ON r.sourceid = station
JOIN hourly_values n ON n.sourceid = neighbour AND n.moment = r.moment
GROUP BY r.sourceid, r.datek, r.timek, r.value
HAVING count(*) >= 3 AND round(abs(r.value - median(n.value)), 6) > 5

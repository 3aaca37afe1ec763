-- uses: positioned_stations, hourly_readings
WITH placed AS (
    SELECT * FROM positioned_stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), pairs AS (
    SELECT a.id AS borrower, b.id AS lender,
           a.latitude - b.latitude AS north, a.longitude - b.longitude AS east,
           cos(radians(a.latitude)) * cos(radians(b.latitude)) AS narrowing
    FROM placed a JOIN placed b ON a.id != b.id
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY north * north + east * east, b.entry_no) = 1
)
SELECT floor(2 * 6371 * asin(sqrt(least(
           pow(sin(radians(north) / 2), 2) + narrowing * pow(sin(radians(east) / 2), 2), 1))))::INT AS km,
       count(DISTINCT borrower) AS stations, count(*) AS hours,
       round(avg(abs(own.value - lent.value)), 9) AS mean_error,
       avg(((own.value < 0) != (lent.value < 0))::INT) AS wrong_side_share
FROM pairs
JOIN hourly_readings own ON own.sourceid = borrower
JOIN hourly_readings lent ON lent.sourceid = lender AND lent.datek = own.datek AND lent.timek = own.timek
WHERE own.value IS NOT NULL AND lent.value IS NOT NULL
GROUP BY km

-- uses: route_temperatures
SELECT route_long_name, kdate, buss_stopp_name, temperatur
FROM route_temperatures
QUALIFY row_number() OVER (
    PARTITION BY route_long_name, kdate ORDER BY temperatur DESC, buss_stopp_name DESC) = 1

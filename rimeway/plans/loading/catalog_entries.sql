-- Catalogue entries that have an id and two decimal coordinates.
SELECT entry_no, county, id, name,
       decimals[2]::DOUBLE AS latitude, decimals[1]::DOUBLE AS longitude
FROM (SELECT *, regexp_extract_all(geometry, '-?[0-9]+\.[0-9]+') AS decimals FROM station_catalog)
WHERE id IS NOT NULL AND len(decimals) >= 2

WITH points AS (
    SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng
    FROM raw_geolocation
    WHERE geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -33
      AND geolocation_zip_code_prefix IS NOT NULL
)
SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS points,
       avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM points GROUP BY 1

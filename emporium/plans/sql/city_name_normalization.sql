WITH canon AS (
    SELECT geolocation_zip_code_prefix, geolocation_city,
           trim(regexp_replace(
               replace(replace(replace(lower(strip_accents(nfc_normalize(geolocation_city))), '''', ' '),
                               chr(8217), ' '), chr(700), ' '),
               '\s+', ' ', 'g')) AS canonical_city
    FROM raw_geolocation
)
SELECT geolocation_zip_code_prefix, canonical_city,
       count(DISTINCT geolocation_city) AS variants, count(*) AS row_count
FROM canon GROUP BY 1, 2

-- Parsed coordinates (decimal comma accepted) and the geocoding flag of every register row.
WITH p AS (SELECT nro_anuncio, TRY_CAST(replace(lat, ',', '.') AS DOUBLE) AS lat, TRY_CAST(replace(long, ',', '.') AS DOUBLE) AS long FROM ad_register)
SELECT nro_anuncio, lat, long, COALESCE(lat IS NULL OR long IS NULL OR lat = 0 OR lat > -30, TRUE) AS needs_geocoding FROM p

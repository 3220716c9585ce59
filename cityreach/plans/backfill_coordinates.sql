-- Kept register rows; flagged rows take the cached point of their address key, or null.
WITH k AS (
  SELECT nro_anuncio, TRY_CAST(replace(lat, ',', '.') AS DOUBLE) AS lat, TRY_CAST(replace(long, ',', '.') AS DOUBLE) AS long,
    lower(trim(CASE WHEN (trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(array_to_string(list_transform(string_split(lower(CASE WHEN calle_nombre IN ('', 'NULL') THEN NULL ELSE calle_nombre END), ''), lambda c, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(lower(CASE WHEN calle_nombre IN ('', 'NULL') THEN NULL ELSE calle_nombre END), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE c END), ''), '\s+', ' ', 'g'), '\bAvda\b\.?', 'Avenida', 'g'), '\bAv\b\.?', 'Avenida', 'g'), '\bPje\b\.?', '', 'g'), '\bBlvd\b\.?', '', 'g'), '\bPte\b\.?(\s)', '\1', 'g'), '\bGob\b\.?(\s)', '\1', 'g'), '\bDr\b\.?(\s)', '\1', 'g'), '\bInt\b\.?(\s)', '\1', 'g'), '\bTte Gral\b\.?(\s)', '\1', 'g'), '\bSdo\b\.?', 'Soldado', 'g'), '\bGral\b\.?', 'General', 'g'), '\bCnel\b\.?', 'Coronel', 'g'), '\bAlmte\b\.?', 'Almirante', 'g'), '\bCmdro\b\.?', 'Comodoro', 'g'), '\bRgto\b\.?', 'Regimiento', 'g'), '\bFgta\b\.?', 'Fragata', 'g'), '\s+', ' ', 'g'))) IS NULL THEN NULL ELSE regexp_replace(trim(regexp_replace((trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(array_to_string(list_transform(string_split(lower(CASE WHEN calle_nombre IN ('', 'NULL') THEN NULL ELSE calle_nombre END), ''), lambda c, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(lower(CASE WHEN calle_nombre IN ('', 'NULL') THEN NULL ELSE calle_nombre END), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE c END), ''), '\s+', ' ', 'g'), '\bAvda\b\.?', 'Avenida', 'g'), '\bAv\b\.?', 'Avenida', 'g'), '\bPje\b\.?', '', 'g'), '\bBlvd\b\.?', '', 'g'), '\bPte\b\.?(\s)', '\1', 'g'), '\bGob\b\.?(\s)', '\1', 'g'), '\bDr\b\.?(\s)', '\1', 'g'), '\bInt\b\.?(\s)', '\1', 'g'), '\bTte Gral\b\.?(\s)', '\1', 'g'), '\bSdo\b\.?', 'Soldado', 'g'), '\bGral\b\.?', 'General', 'g'), '\bCnel\b\.?', 'Coronel', 'g'), '\bAlmte\b\.?', 'Almirante', 'g'), '\bCmdro\b\.?', 'Comodoro', 'g'), '\bRgto\b\.?', 'Regimiento', 'g'), '\bFgta\b\.?', 'Fragata', 'g'), '\s+', ' ', 'g'))) || ' ' || COALESCE(CASE WHEN isnan(TRY_CAST(CASE WHEN calle_altura IN ('', 'NULL') THEN NULL ELSE calle_altura END AS DOUBLE)) THEN NULL ELSE CAST(CAST(trunc(TRY_CAST(CASE WHEN calle_altura IN ('', 'NULL') THEN NULL ELSE calle_altura END AS DOUBLE)) AS BIGINT) AS VARCHAR) END, '') || ', Ciudad de Buenos Aires, Argentina', '\s+', ' ', 'g')), ',\s*,', ',', 'g') END)) AS address_key
  FROM ad_register
  WHERE NOT COALESCE(upper(caracteristica) IN ('TRANSP.PUBLICO', 'TAXI') OR upper(tipo) = 'SUBTERRANEO' OR upper(clase) = 'LETRERO', FALSE)
), f AS (SELECT *, COALESCE(lat IS NULL OR long IS NULL OR lat = 0 OR lat > -30, TRUE) AS needs_geocoding FROM k)
SELECT f.nro_anuncio,
  CASE WHEN f.needs_geocoding THEN c.lat ELSE f.lat END AS lat,
  CASE WHEN f.needs_geocoding THEN c.long ELSE f.long END AS long,
  f.needs_geocoding,
  COALESCE(f.needs_geocoding AND c.address IS NOT NULL, FALSE) AS geocoded
FROM f LEFT JOIN geocode_cache c ON c.address = f.address_key

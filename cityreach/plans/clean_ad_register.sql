-- Register rows cleaned and typed: blanks and 'NULL' are missing, categories upper-cased,
-- numbers and dates parsed leniently, street names title-cased.
SELECT
  CASE WHEN regexp_full_match(trim(CASE WHEN nro_anuncio IN ('', 'NULL') THEN NULL ELSE nro_anuncio END), '[0-9]+')
       THEN TRY_CAST(trim(nro_anuncio) AS BIGINT) END AS nro_anuncio,
  COALESCE(upper(CASE WHEN tipo IN ('', 'NULL') THEN NULL ELSE tipo END), '') AS tipo,
  COALESCE(upper(CASE WHEN clase IN ('', 'NULL') THEN NULL ELSE clase END), '') AS clase,
  COALESCE(upper(CASE WHEN caracteristica IN ('', 'NULL') THEN NULL ELSE caracteristica END), '') AS caracteristica,
  CASE WHEN strpos(CASE WHEN metros IN ('', 'NULL') THEN NULL ELSE metros END, ',') > 0 THEN NULL ELSE TRY_CAST(CASE WHEN metros IN ('', 'NULL') THEN NULL ELSE metros END AS DOUBLE) END AS metros,
  COALESCE(TRY_CAST(CASE WHEN zona IN ('', 'NULL') THEN NULL ELSE zona END AS BIGINT), 0) AS zona,
  CASE WHEN regexp_full_match(CASE WHEN fecha_alta_anuncio IN ('', 'NULL') THEN NULL ELSE fecha_alta_anuncio END, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(fecha_alta_anuncio AS DATE) END AS fecha_alta_anuncio,
  array_to_string(list_transform(string_split(lower(CASE WHEN calle_nombre IN ('', 'NULL') THEN NULL ELSE calle_nombre END), ''), lambda c, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(lower(CASE WHEN calle_nombre IN ('', 'NULL') THEN NULL ELSE calle_nombre END), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE c END), '') AS calle_nombre,
  COALESCE(CASE WHEN isnan(TRY_CAST(CASE WHEN calle_altura IN ('', 'NULL') THEN NULL ELSE calle_altura END AS DOUBLE)) THEN NULL ELSE CAST(CAST(trunc(TRY_CAST(CASE WHEN calle_altura IN ('', 'NULL') THEN NULL ELSE calle_altura END AS DOUBLE)) AS BIGINT) AS VARCHAR) END, '') AS calle_altura,
  'Ciudad de Buenos Aires' AS ciudad,
  'Argentina' AS pais
FROM ad_register

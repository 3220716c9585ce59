-- Every register row with upper-cased categories and the exclusion flag.
SELECT nro_anuncio, COALESCE(upper(CASE WHEN tipo IN ('', 'NULL') THEN NULL ELSE tipo END), '') AS tipo, COALESCE(upper(CASE WHEN clase IN ('', 'NULL') THEN NULL ELSE clase END), '') AS clase, COALESCE(upper(CASE WHEN caracteristica IN ('', 'NULL') THEN NULL ELSE caracteristica END), '') AS caracteristica,
  COALESCE(upper(caracteristica) IN ('TRANSP.PUBLICO', 'TAXI') OR upper(tipo) = 'SUBTERRANEO' OR upper(clase) = 'LETRERO', FALSE) AS excluded
FROM ad_register

-- Area slider bounds over kept register rows: floor of the smallest and ceiling of the largest area.
WITH m AS (
  SELECT CASE WHEN strpos(CASE WHEN metros IN ('', 'NULL') THEN NULL ELSE metros END, ',') > 0 THEN NULL ELSE TRY_CAST(CASE WHEN metros IN ('', 'NULL') THEN NULL ELSE metros END AS DOUBLE) END AS metros
  FROM ad_register WHERE NOT COALESCE(upper(caracteristica) IN ('TRANSP.PUBLICO', 'TAXI') OR upper(tipo) = 'SUBTERRANEO' OR upper(clase) = 'LETRERO', FALSE)
)
SELECT CAST(COALESCE(floor(min(metros)), 0) AS BIGINT) AS metros_min,
       CAST(COALESCE(ceil(max(metros)), 100) AS BIGINT) AS metros_max
FROM m

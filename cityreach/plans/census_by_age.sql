-- City residents per tract and age band, the two top bands merged.
SELECT id_geo,
  CASE WHEN etiqueta_categoria IN ('100 A 104', '105 Y MÁS') THEN '100 Y MÁS' ELSE etiqueta_categoria END AS tramo_edad,
  CAST(COALESCE(sum(conteo), 0) AS BIGINT) AS total
FROM census_counts
WHERE codigo_variable = 'PERSONA_EDADQUI' AND valor_provincia = '02'
GROUP BY 1, 2

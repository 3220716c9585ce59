-- Tract residents per band split into men and women by the fixed women-per-100-men ratio.
WITH a AS (
  SELECT id_geo,
    CASE WHEN etiqueta_categoria IN ('100 A 104', '105 Y MÁS') THEN '100 Y MÁS' ELSE etiqueta_categoria END AS tramo_edad,
    CAST(COALESCE(sum(conteo), 0) AS BIGINT) AS total
  FROM census_counts
  WHERE codigo_variable = 'PERSONA_EDADQUI' AND valor_provincia = '02'
  GROUP BY 1, 2
), r(tramo_edad, ratio) AS (VALUES
  ('00 A 04', 97), ('05 A 09', 97), ('10 A 14', 97), ('15 A 19', 101), ('20 A 24', 108), ('25 A 29', 109),
  ('30 A 34', 108), ('35 A 39', 106), ('40 A 44', 110), ('45 A 49', 115), ('50 A 54', 118), ('55 A 59', 123),
  ('60 A 64', 126), ('65 A 69', 137), ('70 A 74', 147), ('75 A 79', 163), ('80 A 84', 187), ('85 A 89', 223),
  ('90 A 94', 290), ('95 A 99', 370), ('100 Y MÁS', 557)
), s AS (
  SELECT a.id_geo, a.tramo_edad, a.total,
    CAST(round_even(a.total / (1.0 + r.ratio / 100.0), 0) AS BIGINT) AS hombres
  FROM a JOIN r USING (tramo_edad)
)
SELECT id_geo, tramo_edad, total, hombres, total - hombres AS mujeres, hombres + (total - hombres) = total AS sum_ok FROM s

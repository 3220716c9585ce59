-- Census-style five-year band of every distinct rider age, with the number of legs.
SELECT grupo_edad,
  CASE WHEN grupo_edad IS NULL OR isnan(grupo_edad) THEN 'Desconocido'
       WHEN grupo_edad >= 100 THEN '100 Y MÁS'
       ELSE lpad(CAST(CAST(trunc(grupo_edad) AS BIGINT) AS VARCHAR), 2, '0') || ' A '
            || lpad(CAST(CAST(trunc(grupo_edad) AS BIGINT) + 4 AS VARCHAR), 2, '0') END AS tramo_edad,
  count(*) AS n
FROM trip_legs
GROUP BY grupo_edad

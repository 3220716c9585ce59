-- One row per in-city origin or destination of legs with a card and a weight.
WITH k AS (SELECT * FROM trip_legs WHERE id_tarjeta IS NOT NULL AND factor_expansion_viaje IS NOT NULL)
SELECT leg_id, 'origen' AS "end", id_tarjeta, factor_expansion_viaje, genero, CASE WHEN grupo_edad IS NULL OR isnan(grupo_edad) THEN 'Desconocido' WHEN grupo_edad >= 100 THEN '100 Y MÁS' ELSE lpad(CAST(CAST(trunc(grupo_edad) AS BIGINT) AS VARCHAR), 2, '0') || ' A ' || lpad(CAST(CAST(trunc(grupo_edad) AS BIGINT) + 4 AS VARCHAR), 2, '0') END AS tramo_edad,
  latitud_origen_viaje AS lat, longitud_origen_viaje AS long, departamento_origen_viaje AS departamento
FROM k WHERE COALESCE(departamento_origen_viaje BETWEEN 2000 AND 5999, FALSE)
UNION ALL
SELECT leg_id, 'destino', id_tarjeta, factor_expansion_viaje, genero, CASE WHEN grupo_edad IS NULL OR isnan(grupo_edad) THEN 'Desconocido' WHEN grupo_edad >= 100 THEN '100 Y MÁS' ELSE lpad(CAST(CAST(trunc(grupo_edad) AS BIGINT) AS VARCHAR), 2, '0') || ' A ' || lpad(CAST(CAST(trunc(grupo_edad) AS BIGINT) + 4 AS VARCHAR), 2, '0') END,
  latitud_destino_viaje, longitud_destino_viaje, departamento_destino_viaje
FROM k WHERE COALESCE(departamento_destino_viaje BETWEEN 2000 AND 5999, FALSE)

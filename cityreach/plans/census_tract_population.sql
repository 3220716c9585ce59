-- Tracts joined to their total-population census rows, repeats kept.
SELECT t.cod_indec, t.dpto, c.conteo, t.geometry
FROM tracts t JOIN census_counts c ON t.cod_indec = c.id_geo
WHERE c.codigo_variable = 'POB_TOT_P'

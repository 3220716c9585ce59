-- Excluded register rows with every column as stored.
SELECT nro_anuncio, tipo, clase, caracteristica, metros, zona, fecha_alta_anuncio, calle_nombre, calle_altura,
  lat, long, observaciones
FROM ad_register
WHERE COALESCE(upper(caracteristica) IN ('TRANSP.PUBLICO', 'TAXI') OR upper(tipo) = 'SUBTERRANEO' OR upper(clase) = 'LETRERO', FALSE)

-- Zoning district family (first token, or U when a token has U then a digit) and its description.
WITH z AS (
  SELECT zone_id, distrito,
    CASE WHEN distrito IS NULL THEN NULL
         WHEN regexp_matches(trim(distrito), 'U[0-9]') THEN 'U'
         ELSE NULLIF(regexp_extract(trim(distrito), '^(\S+)', 1), '') END AS distrito_simply
  FROM zoning
), d(distrito_simply, distrito_desc) AS (VALUES
  ('E4', 'EQUIPAMIENTO ESPECIAL'), ('UP', 'URBANIZACIÓN PARQUE'), ('R2a', 'RESIDENCIAL GENERAL DE DENSIDAD ALTA'),
  ('ARE', 'ÁREA DE RESERVA ECOLÓGICA'), ('R1b', 'RESIDENCIAL EXCLUSIVO DE DENSIDAD MEDIA BAJA'),
  ('RU', 'RENOVACIÓN URBANA'), ('R1a', 'RESIDENCIAL EXCLUSIVO DE DENSIDAD MEDIA'),
  ('R2b', 'RESIDENCIAL GENERAL DE DENSIDAD MEDIA BAJA'), ('C3', 'CENTRO LOCAL'), ('E3', 'EQUIPAMIENTO LOCAL'),
  ('NE', 'NORMAS ESPECIALES'), ('U', 'URBANIZACIÓN DETERMINADA'), ('C2', 'CENTROS PRINCIPALES'),
  ('UP/APH', 'URBANIZACIÓN PARQUE / ÁREA DE PROTECCIÓN HISTÓRICA'), ('APH', 'ÁREA DE PROTECCIÓN HISTÓRICA'),
  ('E2', 'EQUIPAMIENTO GENERAL'), ('E1', 'EQUIPAMIENTO MAYORISTA'), ('P', 'DISTRITO PORTUARIO'),
  ('UF', 'URBANIZACIÓN FUTURA'), ('I1', 'INDUSTRIAL EXCLUSIVO'),
  ('I2', 'INDUSTRIAL COMPATIBLE CON EL USO RESIDENCIAL EN FORMA RESTRINGIDA'),
  ('RUA/E4', 'RENOVACIÓN URBANA LINDERA A AUTOPISTAS / EQUIPAMIENTO ESPECIAL'),
  ('RUA', 'RENOVACIÓN URBANA LINDERA A AUTOPISTAS'), ('C1', 'ÁREA CENTRAL')
)
SELECT z.zone_id, z.distrito, z.distrito_simply, d.distrito_desc FROM z LEFT JOIN d USING (distrito_simply)

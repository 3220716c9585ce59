-- Distinct street names with their normalised spelling: title case, abbreviation rules in order,
-- white space collapsed.
SELECT calle_nombre, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(array_to_string(list_transform(string_split(lower(calle_nombre), ''), lambda c, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(lower(calle_nombre), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE c END), ''), '\s+', ' ', 'g'), '\bAvda\b\.?', 'Avenida', 'g'), '\bAv\b\.?', 'Avenida', 'g'), '\bPje\b\.?', '', 'g'), '\bBlvd\b\.?', '', 'g'), '\bPte\b\.?(\s)', '\1', 'g'), '\bGob\b\.?(\s)', '\1', 'g'), '\bDr\b\.?(\s)', '\1', 'g'), '\bInt\b\.?(\s)', '\1', 'g'), '\bTte Gral\b\.?(\s)', '\1', 'g'), '\bSdo\b\.?', 'Soldado', 'g'), '\bGral\b\.?', 'General', 'g'), '\bCnel\b\.?', 'Coronel', 'g'), '\bAlmte\b\.?', 'Almirante', 'g'), '\bCmdro\b\.?', 'Comodoro', 'g'), '\bRgto\b\.?', 'Regimiento', 'g'), '\bFgta\b\.?', 'Fragata', 'g'), '\s+', ' ', 'g')) AS calle_nombre_norm
FROM (SELECT DISTINCT calle_nombre FROM ad_register WHERE calle_nombre IS NOT NULL)

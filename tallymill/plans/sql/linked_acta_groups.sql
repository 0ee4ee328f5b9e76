WITH RECURSIVE ties AS (
    SELECT id_eleccion, path, 'mesa' AS kind, data.codigoMesa AS value FROM current_details
    UNION SELECT id_eleccion, path, 'scan', unnest(data.archivos).id FROM current_details
), links AS (
    SELECT DISTINCT id_eleccion, a.path, b.path AS other
    FROM ties a JOIN ties b USING (id_eleccion, kind, value) WHERE value <> ''
), reached AS (
    SELECT * FROM links
    UNION SELECT r.id_eleccion, r.path, l.other
    FROM reached r JOIN links l ON l.id_eleccion = r.id_eleccion AND l.path = r.other
)
SELECT r.id_eleccion, r.path, min(other) AS grupo, count(*) AS actas,
       count(DISTINCT nullif(data.codigoMesa, '')) AS mesas
FROM reached r JOIN current_details d ON d.id_eleccion = r.id_eleccion AND d.path = other
GROUP BY ALL HAVING count(*) > 1

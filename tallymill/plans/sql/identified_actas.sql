-- The listed actas that have an id, with the path of their detail.
SELECT *, 'raw/actas/detalle/' || id_acta || '.json' AS path
FROM acta_listing WHERE id_acta IS NOT NULL

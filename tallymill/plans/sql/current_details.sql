-- The newest copy with data of each detail file.
SELECT * FROM acta_details
WHERE data IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_eleccion, path ORDER BY modified_at DESC, worker_id DESC
) = 1

-- The vote lines of each acta's newest copy.
SELECT * FROM landed_lines SEMI JOIN current_details USING (id_eleccion, path, worker_id)

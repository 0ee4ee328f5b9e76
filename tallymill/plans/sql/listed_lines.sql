-- The current vote lines of the listed actas.
SELECT * FROM current_lines JOIN identified_actas USING (id_eleccion, path)

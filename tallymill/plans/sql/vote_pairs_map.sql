SELECT path, line_no,
       if(json_type(vote, 'nombre_departamento') = 'VARCHAR',
          trim(vote ->> 'nombre_departamento', $WHITE_SPACE), 'DESCONOCIDO') AS departamento,
       CASE WHEN json_extract(vote, 'nagrupacion_politica')::VARCHAR
                 NOT IN ('null', '""', '0', '0.0', '-0.0', 'false', '[]', '{}')
                 THEN vote ->> 'nagrupacion_politica'
            WHEN json_type(vote, 'descripcion') = 'VARCHAR'
                 THEN trim(vote ->> 'descripcion', $WHITE_SPACE)
            ELSE 'VOTOS BLANCOS/NULOS' END AS partido,
       coalesce(CASE json_type(vote, 'nvotos')
           WHEN 'DOUBLE' THEN try_cast(trunc(try_cast(vote ->> 'nvotos' AS DOUBLE)) AS BIGINT)
           WHEN 'BOOLEAN' THEN ((vote ->> 'nvotos') = 'true')::BIGINT
           ELSE try_cast(regexp_extract(trim(vote ->> 'nvotos', $WHITE_SPACE), '^[+-]?\d+$')
                         AS BIGINT) END, 0) AS votos,
       departamento || '|' || partido || chr(9) || votos AS pair
FROM vote_objects

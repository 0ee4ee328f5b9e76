-- Every entry of every readable geography feed.
SELECT path, posicion, entry,
       coalesce(trim(entry ->> '$.ubigeo', $WHITE_SPACE), '') AS code,
       entry ->> '$.nombre' AS name
FROM (
    SELECT path, unnest(entries) AS entry, generate_subscripts(entries, 1) AS posicion
    FROM (SELECT path, json_extract(try_cast(body AS JSON), '$.data[*]') AS entries FROM geo_files)
)

SELECT field, count(text) AS n_string,
       count(*) FILTER (kind IN ('UBIGINT', 'BIGINT', 'DOUBLE')) AS n_number,
       count(*) FILTER (kind = 'BOOLEAN') AS n_boolean,
       count(*) FILTER (kind IN ('ARRAY', 'OBJECT')) AS n_nested,
       count(*) FILTER (kind = 'NULL') AS n_null,
       (SELECT count(*) FROM vote_objects) - count(*) AS n_absent,
       count(*) FILTER (trim(text, $WHITE_SPACE) = '') AS n_blank,
       max(length(text))::INT AS max_chars
FROM (
    SELECT field, json_type(value) AS kind, if(kind = 'VARCHAR', value ->> '$', NULL) AS text
    FROM (SELECT unnest(json_keys(vote)) AS field, unnest(json_extract(vote, '$.*')) AS value
          FROM vote_objects)
)
GROUP BY field

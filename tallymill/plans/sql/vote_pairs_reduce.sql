WITH pairs AS (
    SELECT regexp_extract(trim(line, $WHITE_SPACE), '(?s)^([^|\t]*)\|([^\t]*)\t(.*)',
                          ['departamento', 'partido', 'value']) AS pair,
           try_cast(regexp_extract(trim(pair['value'], $WHITE_SPACE), '^[+-]?\d+$') AS BIGINT) AS n
    FROM vote_pair_lines
)
SELECT pair.departamento, pair.partido, sum(n)::BIGINT AS votos,
       concat_ws(chr(9), pair.departamento, pair.partido, sum(n)) AS line
FROM pairs WHERE n IS NOT NULL GROUP BY pair.departamento, pair.partido

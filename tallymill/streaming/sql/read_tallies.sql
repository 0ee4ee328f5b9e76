-- Every record of the tally topics with the polling table and the votes that it reports.
SELECT *, nullif(regexp_extract_all(' ' || msg_value, ' mesa=([^ ]*)', 1)[-1], '') AS mesa,
       regexp_extract_all(' ' || msg_value, ' votos=([^ ]*)', 1)[-1] AS figure,
       try_cast(regexp_extract(trim(figure, $WHITE_SPACE), '^[+-]?\d+$') AS BIGINT) AS votos
FROM tally_log

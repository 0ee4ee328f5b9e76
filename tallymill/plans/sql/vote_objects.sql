-- The vote lines that are JSON objects once stripped.
SELECT path, line_no, try_cast(trim(line, $WHITE_SPACE) AS JSON) AS vote
FROM vote_lines WHERE json_type(vote) = 'OBJECT'

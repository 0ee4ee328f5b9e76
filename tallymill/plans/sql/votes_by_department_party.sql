SELECT departamento, partido, sum(votos)::BIGINT AS votos FROM vote_pairs_map GROUP BY ALL

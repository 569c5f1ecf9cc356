-- uses: buyer_city_scores
SELECT buyer_id, (row_number() OVER (PARTITION BY buyer_id ORDER BY score DESC, code_commune))::INTEGER AS match_rank,
    code_commune, score, try_cast(floor(budget / price + 0.500000001) AS BIGINT) AS surface_atteignable
FROM buyer_city_scores
WHERE passes
QUALIFY match_rank <= 12

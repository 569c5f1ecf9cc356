-- uses: buyer_city_scores
SELECT buyer_id, code_departement, ((2 * sum(score) + count(*)) // (2 * count(*)))::INTEGER AS score,
    count(*) FILTER (passes) AS nb_matching
FROM buyer_city_scores
WHERE code_departement IS NOT NULL
GROUP BY buyer_id, code_departement

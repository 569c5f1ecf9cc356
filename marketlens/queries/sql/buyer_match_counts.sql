-- uses: buyer_city_scores
SELECT buyer_id, count(code_commune) AS nb_matching, min(price) AS min_prix_m2
FROM buyer_profiles LEFT JOIN (SELECT * FROM buyer_city_scores WHERE passes) USING (buyer_id)
GROUP BY buyer_id

-- uses: scored_cities
SELECT *, (row_number() OVER (ORDER BY score DESC, code_commune))::INTEGER AS match_rank
FROM (
    SELECT code_commune, fit AS sub_budget, sub_transport, sub_services, sub_jeune,
        floor(100 * list_sum([80 * fit, 70 * sub_transport, 30 * sub_services])
            / list_sum([80, 70 + 0 * sub_transport, 30 + 0 * sub_services]) + 0.500000001)::INTEGER AS score,
        coalesce(niveau_equipement <> 'Sous-équipée' AND distance_gare_km <= 10, false) AS passes,
        floor(250000 / prix_m2_median + 0.500000001)::BIGINT AS surface_atteignable
    FROM (SELECT *, least(1, greatest(0, (250000 / 70 / prix_m2_median - 0.6) / 0.9)) AS fit FROM scored_cities)
)

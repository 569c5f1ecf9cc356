-- uses: scored_cities
SELECT code_commune, sub_budget, sub_transport, sub_services, sub_jeune, score, match_rank FROM scored_cities

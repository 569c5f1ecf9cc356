-- uses: facilities_silver
WITH latest AS (
    SELECT *, CASE WHEN code_insee LIKE '751%' THEN '75056' WHEN code_insee LIKE '6938%' THEN '69123'
        WHEN code_insee LIKE '132%' THEN '13055' ELSE code_insee END AS code_commune, coalesce(nb, 0) AS n
    FROM facilities_silver
    QUALIFY year = max(year) OVER (PARTITION BY code_commune)
), counted AS (
    SELECT code_commune, year,
        sum(if(facility_dom = 'A', n, 0))::BIGINT AS nb_services,
        sum(if(facility_dom = 'B', n, 0))::BIGINT AS nb_commerces,
        sum(if(facility_dom = 'C', n, 0))::BIGINT AS nb_enseignement,
        sum(if(facility_dom = 'D', n, 0))::BIGINT AS nb_sante,
        sum(if(facility_dom = 'E', n, 0))::BIGINT AS nb_transport,
        sum(if(facility_dom = 'F', n, 0))::BIGINT AS nb_sport_culture,
        sum(if(facility_dom = 'G', n, 0))::BIGINT AS nb_tourisme,
        sum(n)::BIGINT AS nb_total,
        sum(if(facility_type = 'D265', n, 0))::BIGINT AS nb_medecin,
        sum(if(facility_type = 'D307', n, 0))::BIGINT AS nb_pharmacie,
        sum(if(facility_type IN ('C107', 'C108', 'C109'), n, 0))::BIGINT AS nb_ecole,
        sum(if(facility_type IN ('B104', 'B105'), n, 0))::BIGINT AS nb_supermarche,
        sum(if(facility_type = 'B207', n, 0))::BIGINT AS nb_boulangerie
    FROM latest
    GROUP BY code_commune, year
)
SELECT *, ['Sous-équipée', 'Équipée', 'Équipée', 'Bien équipée', 'Bien équipée', 'Très équipée'][
    1 + len([n FOR n IN [nb_medecin, nb_pharmacie, nb_ecole, nb_supermarche, nb_boulangerie] IF n > 0])
] AS niveau_equipement
FROM counted

-- uses: facilities_silver
SELECT code_commune, year, facility_dom, sum(city)::BIGINT AS nb_city, sum(districts)::BIGINT AS nb_districts,
    sum(city + districts)::BIGINT AS nb_counted, sum(greatest(0, least(city, districts)))::BIGINT AS nb_double,
    CASE WHEN nb_counted > 0 THEN 100 * nb_double::DOUBLE / nb_counted END AS pct_double
FROM (
    SELECT code_commune, year, facility_dom,
        coalesce(sum(nb) FILTER (code_insee = code_commune), 0) AS city,
        coalesce(sum(nb) FILTER (code_insee != code_commune), 0) AS districts
    FROM facilities_silver
    JOIN (VALUES ('75056', '751'), ('69123', '6938'), ('13055', '132')) AS cities(code_commune, district)
        ON code_insee = code_commune OR starts_with(code_insee, district)
    GROUP BY code_commune, year, facility_dom, facility_type
)
GROUP BY code_commune, year, facility_dom

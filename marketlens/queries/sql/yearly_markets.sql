-- uses: single_dwelling_sales, commune_latest_figures
WITH placed AS (
    SELECT 'city' AS level, city AS code_insee, * FROM single_dwelling_sales WHERE city IS NOT NULL
    UNION ALL
    SELECT 'district', code_commune, * FROM single_dwelling_sales WHERE city <> code_commune
), markets AS (
    SELECT level, code_insee, year, city,
        min(nom_commune) AS name_on_deeds,
        min(code_departement) AS code_departement,
        count(*) AS n,
        round(list_sort(list(prix_m2))[(count(*) + 1) // 2] * 100)::HUGEINT AS median_cents,
        sum(round(prix_m2 * 100)::HUGEINT) AS total_cents,
        list_sort(list(exact_surface))[(count(*) + 1) // 2] AS exact_surface,
        sum((longitude::VARCHAR::DECIMAL(25, 12) * 1000000000000)::HUGEINT) AS east, count(longitude) AS n_east,
        sum((latitude::VARCHAR::DECIMAL(25, 12) * 1000000000000)::HUGEINT) AS north, count(latitude) AS n_north,
        min(date_mutation) AS period_start,
        max(date_mutation) AS period_end
    FROM placed
    WHERE year IS NOT NULL
    GROUP BY level, code_insee, year, city
)
SELECT level, city, code_insee, year, coalesce(nom_commune, name_on_deeds) AS name, code_departement, region,
    population, insee_ref_year, type_commune, revenu_median, revenu_ref_year,
    CASE WHEN income_cents > 0 THEN ((1400 * median_cents + income_cents) // (2 * income_cents))::DOUBLE / 10 END
        AS affordability_years,
    (sign(income_cents) * ((20 * abs(income_cents) + median_cents) // (2 * median_cents)))::DOUBLE / 10 AS m2_par_an,
    CASE WHEN affordability_years < 7 THEN 'Très abordable' WHEN affordability_years < 12 THEN 'Abordable'
        WHEN affordability_years < 18 THEN 'Tendu' WHEN affordability_years >= 18 THEN 'Très tendu' END
        AS affordability_class,
    median_cents::DOUBLE / 100 AS prix_m2_median,
    ((2 * total_cents + n) // (2 * n))::DOUBLE / 100 AS prix_m2_mean,
    ((exact_surface + 5000000000) // 10000000000)::DOUBLE / 100 AS surface_median,
    n AS nb_transactions,
    (sign(east) * ((abs(east) + 500000 * n_east) // (1000000 * nullif(n_east, 0))))::DOUBLE / 1e6 AS longitude,
    (sign(north) * ((abs(north) + 500000 * n_north) // (1000000 * nullif(n_north, 0))))::DOUBLE / 1e6 AS latitude,
    period_start, period_end
FROM markets
LEFT JOIN (SELECT *, round(revenu_median * 100)::HUGEINT AS income_cents FROM commune_latest_figures) USING (code_insee)

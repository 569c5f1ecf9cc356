-- uses: city_metrics_gold, stations_gold
SELECT table_name, row_key, test.column_name AS column_name, test.reason AS reason
FROM (
    SELECT 'city_metrics_gold' AS table_name, code_commune || '/' || year AS row_key, unnest([
        {'column_name': 'nom_commune', 'reason': 'null', 'broken': nom_commune IS NULL},
        {'column_name': 'code_departement', 'reason': 'null', 'broken': code_departement IS NULL},
        {'column_name': 'code_departement', 'reason': 'too_long', 'broken': length(code_departement) > 3},
        {'column_name': 'revenu_median', 'reason': 'overflow', 'broken': abs(revenu_median) >= 1e10},
        {'column_name': 'surface_median', 'reason': 'overflow', 'broken': abs(surface_median) >= 1e6},
        {'column_name': 'affordability_years', 'reason': 'overflow', 'broken': abs(affordability_years) >= 1e5},
        {'column_name': 'm2_par_an', 'reason': 'overflow', 'broken': abs(m2_par_an) >= 1e5},
        {'column_name': 'population', 'reason': 'overflow', 'broken': abs(population) >= 2147483648}
    ]) AS test
    FROM city_metrics_gold
    UNION ALL
    SELECT 'stations_gold', code_uic, unnest([
        {'column_name': 'nom_gare', 'reason': 'null', 'broken': nom_gare IS NULL},
        {'column_name': 'code_uic', 'reason': 'too_long', 'broken': length(code_uic) > 10},
        {'column_name': 'segment_drg', 'reason': 'too_long', 'broken': length(segment_drg) > 2},
        {'column_name': 'frequentation', 'reason': 'overflow', 'broken': abs(frequentation) >= 2147483648}
    ])
    FROM stations_gold
)
WHERE test.broken

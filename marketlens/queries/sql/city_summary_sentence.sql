-- uses: city_insights
SELECT code_commune,
    nom_commune || coalesce(' présente un marché ' || lower(affordability_class), ' en un coup d''œil')
    || CASE WHEN abs(gap) >= 5
        THEN ', avec un prix médian ' || abs(gap) || ' % ' || if(gap > 0, 'au-dessus', 'en dessous')
            || ' de la moyenne nationale (' || price || ').'
        ELSE ', à ' || price || '.' END
    || if(living = '', '', ' Côté cadre de vie : ' || living || '.') AS summary
FROM (
    SELECT *, figure::INTEGER AS gap,
        replace(format('{:,}', round(prix_m2_median)::BIGINT), ',', chr(8239)) || ' €/m²' AS price,
        concat_ws(', ', 'desserte « ' || lower(desserte_class) || ' »', 'zone « ' || lower(niveau_equipement) || ' »',
            if(pct_moins25 >= 25 AND pct_25_64 >= 45, 'profil démographique adapté aux jeunes actifs', NULL)) AS living
    FROM city_profiles JOIN city_insights USING (code_commune)
    WHERE category = 'market'
)

-- uses: scored_cities
SELECT code_commune,
    list_max([if(score >= b, b, 0) FOR b IN [25, 40, 55, 75]]) AS score_band,
    list_max([if(prix_m2_median >= b, b, 0) FOR b IN [3000, 4500, 6500, 9000]]) AS price_band,
    list_max([if(prix_m2_median >= b, b, 0) FOR b IN [4000, 6000]]) AS marker_band,
    CASE WHEN pct_moins25 IS NOT NULL
        THEN list_max([if(round(100 * (pct_moins25 + pct_25_64)) >= 100 * b, b, 0) FOR b IN [75, 80, 85]]) END AS active_band
FROM scored_cities

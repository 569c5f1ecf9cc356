-- uses: city_profiles
SELECT if(grouping(region) = 1, 'country', 'region') AS scope, region, count(*) AS nb_cities,
    coalesce(sum(nb_transactions), 0)::BIGINT AS nb_transactions,
    coalesce(fsum(prix_m2_median * nb_transactions) / sum(nb_transactions), 0) AS prix_m2_median,
    coalesce(fsum(revenu_median * people) / sum(people) FILTER (revenu_median IS NOT NULL), 0) AS revenu_median,
    coalesce(fsum(affordability_years * people) / sum(people) FILTER (affordability_years IS NOT NULL), 0)
        AS affordability_years,
    coalesce(fsum(pct_moins25 * people) / sum(people) FILTER (pct_moins25 IS NOT NULL), 0) AS pct_moins25
FROM (SELECT *, CASE WHEN population > 0 THEN population END AS people FROM city_profiles)
GROUP BY ROLLUP (region)

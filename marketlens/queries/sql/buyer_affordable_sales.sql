-- uses: sales_silver
SELECT buyer_id, count(type_local) AS nb_sales, count(*) FILTER (type_local = 'Maison') AS nb_houses,
    max(surface_reelle_bati) AS max_surface
FROM buyer_profiles
LEFT JOIN (SELECT * FROM sales_silver QUALIFY year = max(year) OVER ())
    ON valeur_fonciere <= if(isfinite(budget_total), budget_total, 'infinity'::DOUBLE)
    AND surface_reelle_bati >= if(isfinite(surface), surface, '-infinity'::DOUBLE)
GROUP BY buyer_id

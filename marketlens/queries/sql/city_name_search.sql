-- uses: latest_cities
SELECT term, (row_number() OVER (PARTITION BY term ORDER BY prix_m2_median DESC, code_commune))::INTEGER AS match_no,
    code_commune, nom_commune, prix_m2_median, count(*) OVER (PARTITION BY term) AS total
FROM (SELECT *, unnest(['saint', 'é', '-sur-', 'l''', 'ville', 'zzz']) AS term FROM latest_cities)
WHERE contains(lower(nom_commune), term)
QUALIFY match_no <= 8

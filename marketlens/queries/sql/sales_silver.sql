-- uses: single_dwelling_sales
SELECT id_mutation, date_mutation, year, month, code_commune, code_departement, nom_commune, type_local,
    surface_reelle_bati, nombre_pieces_principales, valeur_fonciere, prix_m2, longitude, latitude
FROM single_dwelling_sales

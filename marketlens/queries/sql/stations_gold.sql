-- uses: stations_silver
SELECT * REPLACE (
    CASE WHEN code_commune LIKE '751%' THEN '75056' WHEN code_commune LIKE '6938%' THEN '69123'
        WHEN code_commune LIKE '132%' THEN '13055' ELSE code_commune END AS code_commune
)
FROM stations_silver

-- uses: dwelling_rows
SELECT * FROM dwelling_rows QUALIFY count(*) OVER (PARTITION BY id_mutation) = 1 AND plausible

-- uses: cube_documents
SELECT table_name, year, CASE WHEN cell.geo LIKE '%-%-%' THEN split_part(cell.geo, '-', 2) END AS geo_level,
    count(*) AS nb_observations,
    count(DISTINCT doc_id) AS nb_documents,
    count(DISTINCT cell.geo) AS nb_geo,
    count(*) FILTER (isfinite(cell.value) IS NOT TRUE) AS nb_without_value,
    min(cell.value) FILTER (isfinite(cell.value)) AS min_value,
    max(cell.value) FILTER (isfinite(cell.value)) AS max_value
FROM (SELECT table_name, year, doc_id, unnest(cells) AS cell FROM cube_documents)
GROUP BY ALL

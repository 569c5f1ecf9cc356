-- uses: delivered_facilities
SELECT code_insee, year, facility_dom, facility_type, nb FROM delivered_facilities

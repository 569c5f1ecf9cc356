-- uses: delivered_facilities
SELECT * FROM delivered_facilities

-- uses: sales_silver
SELECT * FROM sales_silver

-- uses: gold_fact_sales
SELECT * FROM gold_fact_sales WHERE shipping_date >= DATE '2024-01-01'

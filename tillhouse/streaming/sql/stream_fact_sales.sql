-- uses: gold_fact_sales
SELECT * FROM gold_fact_sales

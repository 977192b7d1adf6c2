-- uses: basket_members
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM basket_members)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders, a.orders AS orders_a,
       b.orders AS orders_b, count(*) / a.orders AS confidence,
       count(*) * (SELECT count(DISTINCT basket) FROM basket_members) / (a.orders * b.orders) AS lift
FROM members a JOIN members b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING count(*) >= 3

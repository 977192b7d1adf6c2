-- uses: basket_members
WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT basket) AS n, greatest(10, (count(DISTINCT basket) + 999) // 1000) AS needed
    FROM basket_members
), occurrences AS (
    SELECT basket, [product] AS members
    FROM basket_members
    QUALIFY count(*) OVER (PARTITION BY product) >= (SELECT needed FROM baskets)
    UNION ALL
    SELECT basket, list_append(members, product)
    FROM occurrences JOIN basket_members USING (basket)
    WHERE product > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product) >= (SELECT needed FROM baskets)
)
SELECT array_to_string(members, ',') AS products, len(members)::INT AS set_size, count(*) AS order_count,
       count(*) / (SELECT n FROM baskets) AS support
FROM occurrences
WHERE len(members) > 1
GROUP BY members

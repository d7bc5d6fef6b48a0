-- The least-squares line of log quantity on log relative price, per category.
SELECT category_id, count(*) AS line_count,
       if(var_pop(x) >= 1e-9, regr_slope(y, x), NULL) AS elasticity,
       if(var_pop(x) >= 1e-9, regr_intercept(y, x), NULL) AS intercept
FROM (SELECT s.category_id, ln(unit_price::DOUBLE / sale_price::DOUBLE) AS x, ln(quantity) AS y
      FROM sales s JOIN products USING (product_sk)
      WHERE unit_price > 0 AND sale_price > 0 AND s.category_id IS NOT NULL)
GROUP BY category_id

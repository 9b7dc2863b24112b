-- Groups of sales rows equal in every column except row_no.
SELECT min(row_no) AS first_row_no, count(*) AS copies
FROM shop_orders
GROUP BY customer_id, age, gender, loyalty_member, product_type, sku, rating, order_status,
         payment_method, unit_price, quantity, total_price, purchase_date, shipping_type,
         addons_purchased, addon_total
HAVING count(*) >= 2

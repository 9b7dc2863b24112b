-- The first five rows of the sales export in file order.
SELECT row_no, customer_id, age, gender, loyalty_member, product_type, sku, rating, order_status,
       payment_method, unit_price, quantity, total_price, purchase_date, shipping_type,
       addons_purchased, addon_total
FROM shop_orders ORDER BY row_no LIMIT 5

-- Per customer of completed orders: total spend, add-on spend, most used payment method.
WITH typed AS (
  SELECT row_no, customer_id, order_status, payment_method, shipping_type, product_type,
         CASE WHEN regexp_full_match(total_price, '-?[0-9]+(\.[0-9]+)?')
              THEN CAST(total_price AS DECIMAL(28, 8)) END AS tp,
         CASE WHEN regexp_full_match(addon_total, '-?[0-9]+(\.[0-9]+)?')
              THEN CAST(addon_total AS DECIMAL(28, 8)) END AS ad,
         CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                   AND substr(purchase_date, 1, 4) <> '0000'
              THEN CAST(try_strptime(purchase_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS d
  FROM shop_orders
), done AS (
  SELECT *, strftime(d, '%Y-%m') AS month, strftime(d, '%Y') || 'Q' || quarter(d) AS quarter
  FROM typed WHERE order_status = 'Completed'
), cust AS (
  SELECT * FROM done WHERE customer_id IS NOT NULL
), per_method AS (
  SELECT customer_id, payment_method, count(*) AS n, min(row_no) AS f
  FROM cust WHERE payment_method IS NOT NULL GROUP BY customer_id, payment_method
), pref AS (
  SELECT customer_id, payment_method FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, f) AS rn FROM per_method)
  WHERE rn = 1
), profile AS (
  SELECT c.customer_id, CAST(coalesce(sum(c.tp), 0) AS DOUBLE) AS total_spend,
         CAST(coalesce(sum(c.ad), 0) AS DOUBLE) AS addon_spend, any_value(p.payment_method) AS preferred_payment
  FROM cust c LEFT JOIN pref p ON c.customer_id = p.customer_id
  GROUP BY c.customer_id
)
SELECT customer_id, total_spend, addon_spend, preferred_payment FROM profile

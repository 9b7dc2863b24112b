-- Sales rows whose amounts or purchase date cannot be read, naming the failing columns.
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
)
SELECT row_no, problems FROM (
  SELECT row_no, list_filter([CASE WHEN tp IS NULL THEN 'total_price' END,
                              CASE WHEN ad IS NULL THEN 'addon_total' END,
                              CASE WHEN d IS NULL THEN 'purchase_date' END], lambda x: x IS NOT NULL) AS problems
  FROM typed)
WHERE len(problems) > 0

-- RFM quintiles (1 = best) and their truncated mean.
WITH l AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders,
         CAST(SUM(total_order_amount) AS DECIMAL(22,2)) AS total_spend,
         MAX(CAST(order_timestamp AS DATE)) AS last_order_date
  FROM orders_raw GROUP BY customer_id
), s AS (
  SELECT customer_id, total_orders, total_spend, last_order_date,
         CAST(DATE '2026-01-01' - last_order_date AS INTEGER) AS days_since_last_order,
         CASE WHEN total_spend >= 10000 THEN 'High-Value'
              WHEN total_spend BETWEEN 2500 AND 9999 THEN 'Medium-Value'
              WHEN total_spend < 2500 THEN 'Low-Value'
              ELSE 'Unknown' END AS customer_segment
  FROM l
), r AS (
  SELECT s.*,
    CAST(ntile(5) OVER (ORDER BY days_since_last_order ASC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS recency_score,
    CAST(ntile(5) OVER (ORDER BY total_orders DESC NULLS FIRST, customer_id ASC NULLS LAST) AS INTEGER) AS frequency_score,
    CAST(ntile(5) OVER (ORDER BY total_spend DESC NULLS FIRST, customer_id ASC NULLS LAST) AS INTEGER) AS monetary_score
  FROM s
)
SELECT *, CAST((recency_score + frequency_score + monetary_score) // 3 AS INTEGER) AS rfm FROM r

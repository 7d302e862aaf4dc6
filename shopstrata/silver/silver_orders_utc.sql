WITH $current_rows,
times AS (
    SELECT order_id, unnest([1, 2, 3, 4, 5]) AS place,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS clock
    FROM current_orders
),
-- Read each time with the offset of two days before and after, and see which readings the clock really showed.
readings AS (
    SELECT *,
           timezone('UTC', timezone('America/Sao_Paulo', clock - INTERVAL 2 DAY)) + INTERVAL 2 DAY AS by_earlier,
           timezone('UTC', timezone('America/Sao_Paulo', clock + INTERVAL 2 DAY)) - INTERVAL 2 DAY AS by_later,
           timezone('America/Sao_Paulo', timezone('UTC', by_earlier)) = clock AS earlier_fits,
           timezone('America/Sao_Paulo', timezone('UTC', by_later)) = clock AS later_fits,
           if(later_fits AND NOT earlier_fits, by_later, by_earlier) AS utc
    FROM times
)
SELECT order_id, max(utc) FILTER (place = 1) AS purchase_utc, max(utc) FILTER (place = 2) AS approved_utc,
       max(utc) FILTER (place = 3) AS carrier_utc, max(utc) FILTER (place = 4) AS delivered_utc,
       max(utc) FILTER (place = 5) AS estimated_utc,
       (count(*) FILTER (NOT earlier_fits AND NOT later_fits))::INT AS skipped_times,
       (count(*) FILTER (earlier_fits AND later_fits AND by_earlier <> by_later))::INT AS repeated_times
FROM readings GROUP BY order_id

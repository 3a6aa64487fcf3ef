-- Reads a relation named scored that has the three scores as r, f and m.
SELECT * EXCLUDE (r, f, m), r::INT AS recency_score, f::INT AS frequency_score, m::INT AS monetary_score,
       (r + f + m)::INT AS rfm_total,
       CASE WHEN rfm_total >= 13 THEN 'Champions'
            WHEN rfm_total >= 10 THEN 'Loyal Customers'
            WHEN rfm_total >= 7 THEN 'Potential Loyalists'
            WHEN r >= 4 AND f <= 2 THEN 'New Customers'
            WHEN r <= 2 AND f >= 3 THEN 'At Risk'
            WHEN r <= 2 AND f <= 2 THEN 'Lost'
            ELSE 'Needs Attention' END AS customer_segment
FROM scored

-- with: customer_history
SELECT customer_id, held.version_number, held.customer_city, held.effective_date, held.expiry_date,
       latest.version_number AS current_version, latest.customer_city AS current_city,
       held.customer_city IS DISTINCT FROM latest.customer_city AS city_differs
FROM customer_history held JOIN customer_history latest USING (customer_id)
WHERE latest.is_current AND held.effective_date <= DATE '2025-06-01' AND held.expiry_date > DATE '2025-06-01'

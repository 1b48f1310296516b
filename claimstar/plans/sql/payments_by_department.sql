-- Amount paid per department bucket.
SELECT dp.department_type, CAST(sum(f.paid_amount * f.total_services) AS DECIMAL(38, 2)) AS total_paid
FROM fact f JOIN departments dp USING (department_id)
GROUP BY dp.department_type

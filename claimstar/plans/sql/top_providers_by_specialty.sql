-- Top three providers by amount paid within each specialty, ties kept.
, providers AS (
    SELECT d.doctor_id, lower(d.specialty) AS k, d.specialty, d.first_name || ' ' || d.last_name AS provider_name,
           d.city, sum(f.paid_amount * f.total_services) AS total_paid
    FROM fact f JOIN doctors d USING (doctor_id)
    GROUP BY d.doctor_id, d.specialty, d.first_name, d.last_name, d.city
), shown AS (
    SELECT k, max(specialty) AS specialty_shown FROM providers GROUP BY k
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY k ORDER BY total_paid DESC NULLS LAST) AS rnk FROM providers
)
SELECT s.specialty_shown AS specialty, r.provider_name, r.city,
       CAST(r.total_paid AS DECIMAL(38, 2)) AS total_paid, CAST(r.rnk AS INTEGER) AS rank_in_specialty
FROM ranked r JOIN shown s ON r.k IS NOT DISTINCT FROM s.k
WHERE r.rnk <= 3
ORDER BY specialty NULLS FIRST, rank_in_specialty

-- Raw specialties per department bucket, largest first.
SELECT department_type, CAST(count(*) AS BIGINT) AS specialties FROM departments
GROUP BY department_type ORDER BY specialties DESC, department_type

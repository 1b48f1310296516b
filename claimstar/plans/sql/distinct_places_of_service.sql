-- Distinct place-of-service values of the fact.
SELECT DISTINCT place_of_service FROM fact

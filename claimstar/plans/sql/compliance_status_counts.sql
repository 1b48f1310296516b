-- Hospitals per compliance status.
SELECT compliance_status, CAST(count(*) AS BIGINT) AS hospitals FROM hospitals GROUP BY compliance_status

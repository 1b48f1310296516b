-- The claims model rebuilt from the raw tables as common table expressions.
-- Text is compared ignoring case (lower) and shown as the group's largest
-- spelling (max). Trimming removes spaces only. Amounts and counts parse only
-- when, without '$' and ',' and surrounding spaces, they are an optionally
-- signed decimal number.
raw_lines AS (
    SELECT
        *,
        trim(npi, ' ') AS t_npi,
        trim(replace(total_beneficiaries, ',', ''), ' ') AS t_bene,
        trim(replace(total_services, ',', ''), ' ') AS t_serv,
        trim(replace(replace(avg_submitted_charge, '$', ''), ',', ''), ' ') AS t_billed,
        trim(replace(replace(avg_allowed_amount, '$', ''), ',', ''), ' ') AS t_allowed,
        trim(replace(replace(avg_payment_amount, '$', ''), ',', ''), ' ') AS t_paid,
        trim(replace(replace(avg_standardized_amount, '$', ''), ',', ''), ' ') AS t_std
    FROM provider_service_lines
),
lines AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(t_npi, '[+-]?[0-9]+') THEN TRY_CAST(t_npi AS BIGINT) END AS npi_number,
        CASE WHEN regexp_full_match(t_bene, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(round(TRY_CAST(t_bene AS DECIMAL(38, 2)), 0) AS INTEGER) END AS bene_n,
        CASE WHEN regexp_full_match(t_serv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(round(TRY_CAST(t_serv AS DECIMAL(38, 2)), 0) AS INTEGER) END AS services_n,
        CASE WHEN regexp_full_match(t_billed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(t_billed AS DECIMAL(12, 2)) END AS billed_v,
        CASE WHEN regexp_full_match(t_allowed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(t_allowed AS DECIMAL(12, 2)) END AS allowed_v,
        CASE WHEN regexp_full_match(t_paid, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(t_paid AS DECIMAL(12, 2)) END AS paid_v,
        CASE WHEN regexp_full_match(t_std, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(t_std AS DECIMAL(12, 2)) END AS std_v
    FROM raw_lines
),
doctor_rows AS (
    SELECT
        npi_number,
        trim(first_name, ' ') AS first_name,
        trim(last_name, ' ') AS last_name,
        trim(provider_type, ' ') AS specialty,
        trim(credentials, ' ') AS credentials,
        trim(city, ' ') AS city,
        state,
        CASE lower(entity_code) WHEN 'i' THEN 'Individual' WHEN 'o' THEN 'Organization' ELSE 'Unknown' END
            AS entity_type
    FROM lines
),
doctors AS (
    SELECT
        row_number() OVER (ORDER BY npi_number, max(first_name), max(last_name), max(specialty),
                                    max(credentials), max(city), max(state), entity_type) AS doctor_id,
        npi_number,
        max(first_name) AS first_name,
        max(last_name) AS last_name,
        max(specialty) AS specialty,
        CAST(NULL AS VARCHAR) AS gender,
        max(credentials) AS credentials,
        max(city) AS city,
        max(state) AS state,
        entity_type
    FROM doctor_rows
    GROUP BY npi_number, lower(first_name), lower(last_name), lower(specialty), lower(credentials),
             lower(city), lower(state), entity_type
),
procedure_groups AS (
    SELECT
        max(hcpcs_code) AS hcpcs_code,
        max(trim(hcpcs_desc, ' ')) AS description,
        CASE lower(hcpcs_drug_ind) WHEN 'y' THEN 'Drug/Medication' WHEN 'n' THEN 'Procedure/Service'
             ELSE 'Other' END AS category,
        sum(CAST(paid_v * 100 AS BIGINT)) AS paid_cents,
        count(paid_v) AS paid_n
    FROM lines
    WHERE hcpcs_code IS NOT NULL
    GROUP BY lower(hcpcs_code), lower(trim(hcpcs_desc, ' ')), lower(hcpcs_drug_ind)
),
procedures AS (
    SELECT
        row_number() OVER (ORDER BY hcpcs_code, description, category) AS procedure_id,
        hcpcs_code,
        description,
        category,
        -- Mean in whole cents, rounded half away from zero.
        CASE WHEN paid_n > 0 THEN CAST(
            CAST(sign(paid_cents) * ((2 * abs(paid_cents) + paid_n) // (2 * paid_n)) AS DECIMAL(18, 0))
            * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) END AS avg_medicare_payment
    FROM procedure_groups
),
department_names AS (
    SELECT max(provider_type) AS department_name
    FROM lines
    WHERE provider_type IS NOT NULL
    GROUP BY lower(provider_type)
),
departments AS (
    SELECT
        row_number() OVER (ORDER BY department_name) AS department_id,
        department_name,
        CASE
            WHEN lower(department_name) LIKE '%surgery%'
              OR lower(department_name) IN ('neurosurgery', 'urology', 'otolaryngology', 'orthopedic surgery',
                                            'ophthalmology', 'podiatry', 'oral surgery (dentist only)',
                                            'maxillofacial surgery')
                THEN 'Surgery'
            WHEN lower(department_name) LIKE '%cardiac%' OR lower(department_name) LIKE '%cardiology%'
              OR lower(department_name) LIKE '%heart%'
                THEN 'Cardiology'
            WHEN lower(department_name) LIKE '%radiology%' OR lower(department_name) LIKE '%pathology%'
              OR lower(department_name) LIKE '%laboratory%' OR lower(department_name) LIKE '%diagnostic%'
              OR lower(department_name) LIKE '%x-ray%' OR lower(department_name) LIKE '%nuclear%'
              OR lower(department_name) LIKE '%slide%'
                THEN 'Diagnostics'
            WHEN lower(department_name) LIKE '%oncology%' OR lower(department_name) LIKE '%hematology%'
              OR lower(department_name) LIKE '%radiation%' OR lower(department_name) LIKE '%transplant%'
                THEN 'Oncology'
            WHEN lower(department_name) IN ('family practice', 'internal medicine', 'general practice',
                                            'nurse practitioner', 'physician assistant', 'geriatric medicine',
                                            'preventive medicine', 'pediatric medicine')
                THEN 'Primary Care'
            WHEN lower(department_name) LIKE '%psych%' OR lower(department_name) LIKE '%counselor%'
              OR lower(department_name) LIKE '%social worker%' OR lower(department_name) LIKE '%marriage%'
              OR lower(department_name) LIKE '%addiction%'
                THEN 'Mental Health'
            WHEN lower(department_name) LIKE '%therap%' OR lower(department_name) LIKE '%rehabilitation%'
              OR lower(department_name) LIKE '%audiologist%' OR lower(department_name) LIKE '%dietitian%'
              OR lower(department_name) LIKE '%chiropractic%'
                THEN 'Therapy & Rehab'
            WHEN lower(department_name) LIKE '%emergency%' OR lower(department_name) LIKE '%critical care%'
              OR lower(department_name) LIKE '%hospitalist%' OR lower(department_name) LIKE '%anesthesi%'
              OR lower(department_name) LIKE '%crna%'
                THEN 'Emergency & Acute'
            WHEN lower(department_name) LIKE '%ambulance%' OR lower(department_name) LIKE '%ambulatory%'
              OR lower(department_name) LIKE '%supplier%' OR lower(department_name) LIKE '%pharmacy%'
              OR lower(department_name) LIKE '%infusion%' OR lower(department_name) LIKE '%immunizer%'
              OR lower(department_name) LIKE '%flu%' OR lower(department_name) LIKE '%idtf%'
                THEN 'Support Services'
            ELSE 'Specialty Medicine'
        END AS department_type,
        CAST(NULL AS INTEGER) AS floor
    FROM department_names
),
fact AS (
    SELECT
        row_number() OVER () AS claim_id,
        d.doctor_id,
        p.procedure_id,
        CAST(NULL AS BIGINT) AS hospital_id,
        dp.department_id,
        l.bene_n AS total_beneficiaries,
        l.services_n AS total_services,
        l.billed_v AS billed_amount,
        l.allowed_v AS allowed_amount,
        l.paid_v AS paid_amount,
        l.std_v AS standardized_amount,
        l.place_of_service
    FROM lines l
    JOIN doctors d ON l.npi_number = d.npi_number
    JOIN procedures p ON lower(l.hcpcs_code) = lower(p.hcpcs_code)
    JOIN departments dp ON lower(trim(l.provider_type, ' ')) = lower(dp.department_name)
),
clean AS (
    SELECT * FROM fact WHERE paid_amount <= billed_amount AND allowed_amount <= billed_amount
),
hospitals AS (
    SELECT
        row_number() OVER (ORDER BY max(trim(hosp_name, ' ')), max(trim(hosp_address, ' ')),
                                    max(trim(city, ' ')), max(state)) AS hospital_id,
        max(trim(hosp_name, ' ')) AS hospital_name,
        max(trim(hosp_address, ' ')) AS address,
        max(trim(city, ' ')) AS city,
        max(state) AS state,
        CASE max(lower(action))
            WHEN 'administrative closure' THEN 'Administrative Closure'
            WHEN 'cap request' THEN 'CAP Request'
            WHEN 'closure notice' THEN 'Closure Notice'
            WHEN 'cmp notice' THEN 'CMP Notice'
            WHEN 'met requirements' THEN 'Met Requirements'
            WHEN 'warning notice' THEN 'Warning Notice'
        END AS compliance_status
    FROM enforcement_actions
    WHERE lower(state) = 'il'
      AND lower(action) IN ('warning notice', 'closure notice', 'met requirements', 'cap request',
                            'administrative closure', 'cmp notice')
    GROUP BY lower(trim(hosp_name, ' ')), lower(trim(hosp_address, ' ')), lower(trim(city, ' ')), lower(state)
),
diagnosis_lines AS (
    SELECT
        trim(substring(raw_line, 1, 7), ' ') AS icd10_code,
        trim(substring(raw_line, 9), ' ') AS description,
        raw_line
    FROM diagnosis_code_lines
    WHERE raw_line IS NOT NULL AND raw_line <> ''
),
diagnoses AS (
    SELECT
        row_number() OVER () AS diagnosis_id,
        icd10_code,
        description,
        CASE lower(substring(raw_line, 1, 1))
            WHEN 'a' THEN 'Infectious diseases'
            WHEN 'b' THEN 'Infectious diseases'
            WHEN 'c' THEN 'Neoplasms/Cancer'
            WHEN 'd' THEN 'Blood disorders'
            WHEN 'e' THEN 'Endocrine/Metabolic'
            WHEN 'f' THEN 'Mental health'
            WHEN 'g' THEN 'Nervous system'
            WHEN 'h' THEN 'Eye and ear'
            WHEN 'i' THEN 'Circulatory system'
            WHEN 'j' THEN 'Respiratory system'
            WHEN 'k' THEN 'Digestive system'
            WHEN 'l' THEN 'Skin conditions'
            WHEN 'm' THEN 'Musculoskeletal'
            WHEN 'n' THEN 'Genitourinary'
            WHEN 'o' THEN 'Pregnancy/Childbirth'
            WHEN 'p' THEN 'Perinatal conditions'
            WHEN 'q' THEN 'Congenital abnormalities'
            WHEN 'r' THEN 'Symptoms/Signs'
            WHEN 's' THEN 'Injury/Trauma'
            WHEN 't' THEN 'Injury/Poisoning'
            WHEN 'u' THEN 'Special codes'
            WHEN 'v' THEN 'External causes'
            WHEN 'w' THEN 'External causes'
            WHEN 'x' THEN 'External causes'
            WHEN 'y' THEN 'External causes'
            WHEN 'z' THEN 'Health status factors'
            ELSE 'Other'
        END AS category
    FROM diagnosis_lines
),
per_doctor AS (
    SELECT
        doctor_id,
        count(*) AS claims,
        sum(total_services) AS services,
        sum(billed_amount * total_services) AS billed,
        sum(paid_amount * total_services) AS paid
    FROM fact
    GROUP BY doctor_id
)

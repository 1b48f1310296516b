-- Enforcement actions of the kept hospitals over time.
, dated AS (
    SELECT lower(trim(hosp_name, ' ')) AS k_name, lower(trim(hosp_address, ' ')) AS k_address, lower(trim(city, ' ')) AS k_city,
           lower(state) AS k_state, trim(hosp_name, ' ') AS hosp_name, trim(hosp_address, ' ') AS address, trim(city, ' ') AS city, state,
           lower(action) AS action_key,
           CASE WHEN regexp_full_match(trim(date_of_action, ' '), '\d{4}-\d{2}-\d{2}')
                THEN try_cast(trim(date_of_action, ' ') AS DATE)
                WHEN regexp_full_match(trim(date_of_action, ' '), '\d{1,2}/\d{1,2}/\d{4}')
                THEN CAST(try_strptime(trim(date_of_action, ' '), '%m/%d/%Y') AS DATE) END AS day
    FROM enforcement_actions
    WHERE lower(state) = 'il'
      AND lower(action) IN ('warning notice', 'closure notice', 'met requirements', 'cap request',
                            'administrative closure', 'cmp notice')
),
histories AS (
    SELECT max(hosp_name) AS hospital_name, max(address) AS address, max(city) AS city, max(state) AS state,
           max(action_key) AS status, count(DISTINCT action_key || coalesce(CAST(day AS VARCHAR), '?')) AS actions,
           min(day) AS first_action_date, max(day) AS latest_action_date,
           max(CAST(day AS VARCHAR) || action_key) AS latest
    FROM dated GROUP BY k_name, k_address, k_city, k_state
),
spellings AS (
    SELECT unnest(['Administrative Closure', 'CAP Request', 'Closure Notice', 'CMP Notice', 'Met Requirements', 'Warning Notice']) AS shown
)
SELECT hospital_name, address, city, state,
       (SELECT shown FROM spellings WHERE lower(shown) = status) AS compliance_status,
       CAST(actions AS BIGINT) AS actions, first_action_date, latest_action_date,
       (SELECT shown FROM spellings WHERE lower(shown) = substring(latest, 11)) AS latest_action
FROM histories

-- The star's profile with the current and with the next customer extract.
SELECT 'before' AS stage, * FROM ($star_profile)
UNION ALL
(WITH crm_cust_info AS (FROM crm_cust_info_next) SELECT 'after', * FROM ($star_profile))

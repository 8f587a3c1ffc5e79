-- Each distinct request with its route or the reason against it.
SELECT *,
    CASE WHEN join_date BETWEEN 10000000 AND 99999999
        THEN try_strptime(join_date::VARCHAR, '%Y%m%d')::DATE
    END AS joined,
    coalesce(isnan(age), true)::INT + coalesce(isnan(income), true)::INT
        + (gender IS NULL)::INT + (join_date IS NULL)::INT AS gaps,
    CASE entry_type
        WHEN 'customer_id' THEN if(is_member, 'existing', 'unknown_customer')
        WHEN 'new_customer' THEN
            CASE WHEN gaps = 4 THEN 'default' WHEN gaps > 0 THEN 'missing_detail'
                WHEN joined IS NULL THEN 'bad_join_date' ELSE 'new' END
        ELSE 'bad_entry_type'
    END AS verdict,
    verdict IN ('existing', 'default', 'new') AS accepted
FROM (SELECT DISTINCT *, customer_id IN (SELECT id FROM profiles) AS is_member FROM offer_requests)

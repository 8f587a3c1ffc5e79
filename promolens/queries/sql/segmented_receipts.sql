-- Each receipt once for every customer group that it belongs to.
SELECT * FROM (
    SELECT *, unnest([
        if(gender_f = 1, 'female', NULL),
        if(gender_m = 1, 'male', NULL),
        if(null_info = 1, 'no_details', NULL),
        CASE WHEN income < 35000 THEN 'income_low' WHEN income >= 70000 THEN 'income_high'
            WHEN income > 35000 THEN 'income_mid' END,
        CASE WHEN days_joined <= 365 THEN 'tenure_short' WHEN days_joined < 730 THEN 'tenure_mid'
            WHEN days_joined > 730 THEN 'tenure_long' END
    ]) AS segment
    FROM receipt_features
)
WHERE segment IS NOT NULL

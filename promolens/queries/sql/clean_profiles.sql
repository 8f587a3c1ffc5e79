-- Profiles with means in place of missing values, tenure and gender flags.
SELECT id,
    if(p.age = 118, avg(p.age) FILTER (p.age <> 118) OVER (), p.age)::DOUBLE AS age,
    if(NOT isnan(p.income), p.income, avg(p.income) FILTER (NOT isnan(p.income)) OVER ()) AS income,
    (p.age = 118)::INT AS null_info,
    (max(joined) OVER () - joined)::INT AS days_joined,
    (gender IS NOT DISTINCT FROM 'F')::INT AS gender_f,
    (gender IS NOT DISTINCT FROM 'M')::INT AS gender_m,
    (gender IS NOT DISTINCT FROM 'O')::INT AS gender_o
FROM dated_profiles p

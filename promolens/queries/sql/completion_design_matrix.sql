-- The non-zero features, offer indicators and products of each receipt.
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY offer_id) - 1 AS k,
        (SELECT count(DISTINCT offer_id) FROM receipt_features) AS n
    FROM receipt_features
),
cells AS (
    SELECT person, offer_id, time_rec, k, n, unnest(range(12)) AS j,
        unnest([
            'age', 'income', 'null_info', 'days_joined', 'gender_f', 'gender_m', 'gender_o',
            'freq_purch_prior', 'avg_purch_amt_prior', 'num_rec_prior', 'percent_view_prior',
            'percent_comp_prior'
        ]) AS feature,
        unnest([
            age, income, null_info, days_joined, gender_f, gender_m, gender_o,
            freq_purch_prior, avg_purch_amt_prior, num_rec_prior, percent_view_prior,
            percent_comp_prior
        ]) AS value
    FROM numbered
)
SELECT person, offer_id, time_rec, j::INT AS term_index, feature AS term, value AS term_value
FROM cells WHERE value <> 0
UNION ALL
SELECT person, offer_id, time_rec, (12 + k)::INT, 'offer:' || offer_id, 1 FROM numbered
UNION ALL
SELECT person, offer_id, time_rec, (12 + n + 12 * k + j)::INT, feature || ':' || offer_id, value
FROM cells WHERE value <> 0

-- Eight variables of each receipt, one per row.
SELECT offer_id,
    unnest([
        'age', 'income', 'gender_f', 'amount', 'avg_purch_amt_prior', 'freq_purch_prior',
        'percent_view_prior', 'percent_comp_prior'
    ]) AS variable,
    unnest([
        age, income, gender_f, amount, avg_purch_amt_prior, freq_purch_prior,
        percent_view_prior, percent_comp_prior
    ]) AS value
FROM receipt_features

-- Quality of a customer's past completion share as a predictor, counting pairs of scores.
WITH tallied AS (
    SELECT scope, percent_comp_prior AS score, sum(success) AS hits, sum(1 - success) AS misses
    FROM (SELECT *, unnest([offer_id, 'all']) AS scope FROM receipt_features)
    GROUP BY ALL
    UNION ALL
    SELECT 'all', 0, 0, 0
),
pairs AS (
    SELECT scope,
        sum(a.hits * b.misses * (1 + sign(a.score - b.score)) / 2)
            / nullif(sum(a.hits * b.misses), 0) AS auc_score
    FROM tallied a JOIN tallied b USING (scope)
    GROUP BY scope
),
confusion AS (
    SELECT scope,
        sum(if(score > 0.5, hits, 0))::BIGINT AS tp, sum(if(score > 0.5, misses, 0))::BIGINT AS fp,
        sum(if(score > 0.5, 0, hits))::BIGINT AS fn, sum(if(score > 0.5, 0, misses))::BIGINT AS tn
    FROM tallied
    GROUP BY scope
)
SELECT scope, tp, fp, fn, tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc_label,
    auc_score
FROM confusion JOIN pairs USING (scope)

-- The best training threshold, applied to both periods.
-- uses: labelled_transactions
WITH split AS (
    SELECT if(txn_timestamp < TIMESTAMP '2024-09-01', 'TRAIN', 'TEST') AS period,
           round(abs(unit_cost_z_by_item), 4) AS score, defect_type = 'CONTEXTUAL_PRICE' AS positive
    FROM labelled_transactions
), candidates AS (
    SELECT score, 2 * sum(positive::INT) OVER flagged / (count(*) OVER flagged + sum(positive::INT) OVER ()) AS f1
    FROM split WHERE period = 'TRAIN'
    WINDOW flagged AS (ORDER BY score DESC)
), best AS (
    SELECT score FROM candidates ORDER BY f1 DESC, score LIMIT 1
), counted AS (
    SELECT period, threshold, count(score) AS row_count, count(*) FILTER (score >= threshold AND positive) AS tp,
           count(*) FILTER (score >= threshold AND NOT positive) AS fp, count(*) FILTER (positive) - tp AS fn
    FROM (SELECT unnest(['TRAIN', 'TEST']) AS period, (FROM best) AS threshold) LEFT JOIN split USING (period)
    GROUP BY period, threshold
)
SELECT *, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM counted

-- Precision and recall at every distinct price score.
-- uses: labelled_transactions
WITH points AS (
    SELECT threshold, hits, (sum(hits) OVER flagged)::BIGINT AS tp, (sum(n - hits) OVER flagged)::BIGINT AS fp,
           nullif(sum(hits) OVER (), 0) AS positives
    FROM (
        SELECT round(abs(unit_cost_z_by_item), 4) AS threshold, count(*) AS n,
               count(*) FILTER (defect_type = 'CONTEXTUAL_PRICE') AS hits
        FROM labelled_transactions GROUP BY ALL
    )
    WINDOW flagged AS (ORDER BY threshold DESC)
)
SELECT threshold, tp, fp, tp / (tp + fp) AS precision, coalesce(tp / positives, 0) AS recall,
       coalesce(sum(hits / positives * tp / (tp + fp)) OVER (), 0) AS average_precision
FROM points

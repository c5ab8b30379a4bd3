-- The streamed variances once all bookings have arrived.
-- uses: fct_labour_hours_variance
SELECT * FROM fct_labour_hours_variance

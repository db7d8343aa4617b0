-- uses: batch_flux_groups
SELECT * EXCLUDE (batch, tonnes), sum(tonnes) AS flux_tc, count(*) AS batches
FROM batch_flux_groups GROUP BY ALL HAVING sum(tonnes) > 0

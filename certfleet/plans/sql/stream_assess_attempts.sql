-- Once the stream has caught up, its verdicts are those of the batch job.
-- uses: assess_certificates
SELECT * FROM assess_certificates

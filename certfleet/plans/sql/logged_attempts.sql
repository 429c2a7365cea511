-- Each distinct attempt of the log, with its verdict.
-- uses: attempt_verdicts
SELECT * FROM attempt_verdicts WHERE origin = 'log'

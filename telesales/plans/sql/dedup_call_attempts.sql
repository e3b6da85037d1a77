-- One row per call attempt id.
SELECT DISTINCT * FROM call_attempts

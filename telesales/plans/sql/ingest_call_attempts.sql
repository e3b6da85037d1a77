-- Call attempts once per attempt id, with a known outcome.
SELECT DISTINCT * FROM call_attempts WHERE outcome IN ('sale', 'no_sale', 'no_answer', 'busy', 'voicemail')

SELECT * FROM quote_responses

SELECT * FROM extract_monthly

SELECT * FROM complaint_rows WHERE complaint_id IS NOT NULL AND precedence = 1

SELECT * FROM street_answers

SELECT * FROM space_states LEFT JOIN inventory USING (spaceid)

-- The backlog judged in order of arrival.
WITH queue AS (SELECT *, seq AS position FROM @payments), seeds AS @profiles, settings AS @usual_limits
SELECT * FROM @judge

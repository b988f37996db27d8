-- The accepted messages judged in order of arrival.
WITH queue AS (SELECT *, seq AS position FROM @decoded), seeds AS @profiles, settings AS @usual_limits
SELECT * FROM @judge

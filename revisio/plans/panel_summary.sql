-- Rows, months and distinct forecasters of the raw forecaster panel per area.
SELECT area, count(*) AS n_rows, count(DISTINCT ym) AS n_months, count(DISTINCT idn) AS n_forecasters
FROM forecaster_gaps GROUP BY area

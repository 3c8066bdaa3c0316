SELECT sex, age_band, count(*) * if(sex = 'M', -1, 1) AS total
FROM registrations
JOIN five_year_bands USING (age)
WHERE sex IN ('M', 'F')
GROUP BY sex, age_band

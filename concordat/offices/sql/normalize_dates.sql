-- uses: date_readings
SELECT phrase, status, date_year, date_precision, bound FROM date_readings WHERE of_office

SELECT * EXCLUDE (year, month, ehailFee) FROM bronze WHERE year = '2024' AND month = '11'

-- uses: aid_rows
SELECT * FROM aid_rows WHERE type_of_assistance = 'Core contributions to multilat'

-- The successful checks that have a serial number.
-- uses: checks
SELECT * FROM checks WHERE is_valid AND serial_number IS NOT NULL

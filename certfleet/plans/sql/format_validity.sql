-- The validity bounds of each attempt without an error, as UTC dates.
-- uses: parse_validity
SELECT attempt_id, valid_from, valid_to FROM parse_validity

-- Longest raw diagnosis line in UTF-8 bytes.
SELECT CAST(max(octet_length(encode(raw_line))) AS INTEGER) AS longest_line FROM diagnosis_code_lines

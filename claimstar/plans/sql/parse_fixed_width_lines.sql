-- Code from characters 1-7 and description from character 9, both trimmed.
SELECT icd10_code, description FROM diagnosis_lines

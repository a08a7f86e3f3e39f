SELECT insurance_type FROM patients GROUP BY insurance_type
ORDER BY insurance_type NULLS LAST

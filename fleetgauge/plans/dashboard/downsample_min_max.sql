-- uses: period_means
SELECT * FROM period_means WHERE field_name IN ('min', 'max')

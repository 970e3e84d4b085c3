-- uses: period_means
SELECT * EXCLUDE (field_name) FROM period_means WHERE field_name = 'avg'

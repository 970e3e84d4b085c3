-- uses: decoded_records
SELECT * EXCLUDE (payload, reason) FROM decoded_records WHERE reason IS DISTINCT FROM 'malformed'

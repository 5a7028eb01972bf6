SELECT sheet_id, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z+00:00' AS uploaded_on FROM sheets

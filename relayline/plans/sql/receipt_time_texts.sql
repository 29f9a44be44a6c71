WITH r AS (SELECT *, strftime(confirmed_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS expected,
                  try_strptime(confirmed_at_text, '%Y-%m-%d %H:%M:%S.%g') AS text_at
           FROM relay_receipts)
SELECT output_message_id, confirmed_at, confirmed_at_text,
       CASE WHEN confirmed_at_text IS NULL THEN 'missing' ELSE 'mismatch' END AS status,
       CAST(round((epoch_us(text_at) - floor(epoch_us(confirmed_at) / 1000) * 1000) / 60e6) AS INTEGER)
         AS offset_minutes
FROM r WHERE confirmed_at_text IS NULL OR confirmed_at_text <> expected

-- History rows checked as outcome records: known status first, then known channel.
SELECT event_id, UPPER(status) AS status, UPPER(channel_type) AS channel_type,
       COALESCE(UPPER(status) IN ('CONTACTED', 'SUPPRESSED', 'EXCLUDED', 'FAILED'), FALSE)
           AND COALESCE(UPPER(channel_type) IN ('EMAIL', 'SMS'), FALSE) AS accepted,
       CASE WHEN NOT COALESCE(UPPER(status) IN ('CONTACTED', 'SUPPRESSED', 'EXCLUDED', 'FAILED'), FALSE)
                THEN 'UNSUPPORTED_STATUS'
            WHEN NOT COALESCE(UPPER(channel_type) IN ('EMAIL', 'SMS'), FALSE) THEN 'UNSUPPORTED_CHANNEL' END
           AS reject_reason
FROM contact_history

SELECT CAST(triggered_at AS DATE) AS day, count(*) AS processed,
       count(*) FILTER (WHERE action = 'campaignkit_trigger' AND external_status_code BETWEEN 200 AND 299) AS sent,
       count(*) FILTER (WHERE action = 'campaignkit_trigger'
                        AND NOT coalesce(external_status_code BETWEEN 200 AND 299, false)) AS failed,
       count(*) FILTER (WHERE action = 'sms_suppressed') AS suppressed,
       count(*) FILTER (WHERE action = 'no_category') AS no_category
FROM sequence_triggers WHERE flow = 'sms' GROUP BY 1

WITH sends AS (
    SELECT uuid, masked_addressees, content, arrived, was_failed, min(inserted_at) AS sent_at
    FROM $flagged_messages
    WHERE direction = 'outbound' AND inserted_at IS NOT NULL AND uuid IS NOT NULL
        AND masked_addressees IS NOT NULL AND content IS NOT NULL
    GROUP BY ALL
)
SELECT lost.uuid, lost.masked_addressees, lost.content, lost.sent_at, again.uuid AS resend_uuid,
    again.sent_at AS resend_at, again.arrived AS resend_arrived
FROM sends lost
LEFT JOIN sends again
    ON again.masked_addressees = lost.masked_addressees AND again.content = lost.content
    AND again.sent_at > lost.sent_at AND again.sent_at <= lost.sent_at + INTERVAL 24 HOUR
WHERE lost.was_failed AND NOT lost.arrived
QUALIFY row_number() OVER (
    PARTITION BY lost.uuid, lost.masked_addressees, lost.content
    ORDER BY again.sent_at, again.uuid) = 1

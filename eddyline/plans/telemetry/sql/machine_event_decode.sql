WITH records AS (
    SELECT msg_id, raw_bytes,
           [CAST('0x' || pair AS INTEGER) FOR pair IN regexp_extract_all(hex(raw_bytes), '..')] AS byte
    FROM machine_events
    WHERE regexp_full_match(hex(raw_bytes), '.{8}0[0-6]000000')
)
SELECT msg_id,
       byte IS NOT NULL AS accepted,
       byte[1] + 256 * (byte[2] + 256 * (byte[3] + 256 * if(byte[4] < 128, byte[4], byte[4] - 256))) AS source_address,
       byte[4] || '.' || byte[3] || '.' || byte[2] || '.' || byte[1] AS address,
       chr(ascii('a') + byte[5]) AS event_type,
       records.raw_bytes AS encoded
FROM machine_events
LEFT JOIN records USING (msg_id)

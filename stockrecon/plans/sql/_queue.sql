queue_text AS (
    SELECT *,
           array_to_string(list_transform(range(0, octet_length(response)::BIGINT),
               lambda i: chr(('0x' || substr(hex(response), (2 * i + 1)::BIGINT, 2))::INTEGER)), '')
               AS response_text,
           array_to_string(list_transform(range(0, octet_length(payload)::BIGINT),
               lambda i: chr(('0x' || substr(hex(payload), (2 * i + 1)::BIGINT, 2))::INTEGER)), '')
               AS payload_text
    FROM integration_queue
)

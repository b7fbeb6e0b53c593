SELECT CASE WHEN address[3] IS DISTINCT FROM first_address[3] THEN 'state'
            WHEN address[2] IS DISTINCT FROM first_address[2] THEN 'city'
            WHEN address[1] IS DISTINCT FROM first_address[1] THEN 'zip'
            ELSE 'returned' END AS change_kind,
       first_address[3] AS from_state, address[3] AS to_state, count(*) AS person_count,
       max(address_count) AS max_addresses
FROM last_order_rows
WHERE address_count >= 2
GROUP BY ALL

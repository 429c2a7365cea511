-- Each certificate's parent and first known ancestor.
-- uses: certificate_inventory, renewal_events
WITH RECURSIVE parents AS (
    SELECT new_issuer, new_serial, old_issuer, old_serial
    FROM renewal_events
    JOIN certificate_inventory n ON n.cert_issuer = new_issuer AND n.serial_number = new_serial
    JOIN certificate_inventory o ON o.cert_issuer = old_issuer AND o.serial_number = old_serial
    WHERE o.first_seen < n.first_seen
    GROUP BY new_issuer, new_serial, old_issuer, old_serial
    QUALIFY row_number() OVER (
        PARTITION BY new_issuer, new_serial ORDER BY count(*) DESC, old_issuer, old_serial
    ) = 1
), lineage AS (
    SELECT cert_issuer, serial_number, NULL::VARCHAR AS parent_issuer,
        NULL::VARCHAR AS parent_serial, cert_issuer AS origin_issuer,
        serial_number AS origin_serial, 0 AS generation
    FROM certificate_inventory
    ANTI JOIN parents ON cert_issuer = new_issuer AND serial_number = new_serial
    UNION ALL
    SELECT new_issuer, new_serial, old_issuer, old_serial, origin_issuer, origin_serial,
        generation + 1
    FROM lineage JOIN parents ON cert_issuer = old_issuer AND serial_number = old_serial
)
SELECT * FROM lineage

WITH RECURSIVE plain AS (
    SELECT record_id, kind, party_id, location_id,
        nullif(trim(regexp_replace(lower(COLUMNS('^(name|postal_code|address1)$')),
            '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), '') AS '\1'
    FROM master_records
), traits AS (
    SELECT record_id AS party_id, [name] AS trait FROM plain WHERE kind = 'party' AND name IS NOT NULL
    UNION
    SELECT p.record_id, [l.postal_code, l.address1]
    FROM plain p
    JOIN plain s ON s.kind = 'party_site' AND s.party_id = p.record_id
    JOIN plain l ON l.kind = 'location' AND l.record_id = s.location_id
    WHERE p.kind = 'party' AND l.postal_code IS NOT NULL AND l.address1 IS NOT NULL
), links AS (
    SELECT DISTINCT a.party_id AS near, b.party_id AS far FROM traits a JOIN traits b USING (trait)
), reach(party_id, reached) AS (
    SELECT record_id, record_id FROM master_records WHERE kind = 'party'
    UNION
    SELECT party_id, far FROM reach JOIN links ON near = reached
)
SELECT party_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY party_id

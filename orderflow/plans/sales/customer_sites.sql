SELECT u.record_id AS site_use_id, a.record_id AS account_id, p.record_id AS party_id, p.name AS party_name, p.category,
    a.customer_class, a.attribute1, a.attribute2, l.postal_code, l.address1
FROM master_records u
JOIN master_records s ON s.kind = 'account_site' AND s.record_id = u.account_site_id
JOIN master_records a ON a.kind = 'account' AND a.record_id = s.account_id
JOIN master_records p ON p.kind = 'party' AND p.record_id = a.party_id
JOIN master_records t ON t.kind = 'party_site' AND t.record_id = s.party_site_id AND t.party_id = p.record_id
JOIN master_records l ON l.kind = 'location' AND l.record_id = t.location_id
WHERE u.kind = 'site_use'

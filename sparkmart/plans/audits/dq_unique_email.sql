SELECT lower(email) AS email_clean, count(*) AS contact_count, min(contact_id) AS first_contact_id
FROM contacts
WHERE email IS NOT NULL
GROUP BY 1
HAVING count(*) > 1

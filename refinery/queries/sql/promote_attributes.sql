-- The optional attributes of silver's payloads.
WITH found AS (
    SELECT chapter_id, document, document ->> '$.attributes.Members' AS members_text,
           document ->> '$.attributes.EditDate' AS edited_text
    FROM silver
)
SELECT chapter_id,
       CASE WHEN regexp_full_match(members_text, '[0-9]{1,9}') THEN members_text::INTEGER END AS members,
       CASE WHEN regexp_full_match(edited_text, '[0-9]{1,13}')
            THEN timezone('UTC', epoch_ms(edited_text::BIGINT)) END AS edited_at,
       CASE WHEN json_type(document, '$.attributes.Tags') = 'ARRAY'
            THEN document ->> '$.attributes.Tags[*]' END AS tags,
       document ->> '$.attributes.Mailing.City' AS mailing_city,
       length(document ->> '$.attributes.Notes')::INTEGER AS notes_length
FROM found

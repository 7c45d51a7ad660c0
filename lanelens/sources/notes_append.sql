-- Notes store after appending all valid submissions (now = 2026-02-08 12:00:00) to an empty store.
SELECT CAST(id AS BIGINT) AS id, note_date, coalesce("timestamp", TIMESTAMP '2026-02-08 12:00:00') AS "timestamp",
       content, coalesce(category, 'General') AS category
FROM notes
WHERE content IS NOT NULL AND content <> '' AND note_date IS NOT NULL

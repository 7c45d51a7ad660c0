-- Stored notes of 2025-06-02 with their time to the minute.
SELECT id, strftime("timestamp", '%Y-%m-%d %H:%M') AS timestamp_str, content, category
FROM {{rows(notes_append)}} n WHERE note_date = DATE '2025-06-02'

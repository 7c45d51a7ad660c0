-- Days that have stored notes.
SELECT DISTINCT note_date FROM {{rows(notes_append)}} n

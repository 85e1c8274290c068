-- Occurrences of each maximal run of ASCII letters and apostrophes in the
-- log files; case kept.
SELECT word, count(*) AS count
FROM (
    SELECT unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word
    FROM landed_lines
    WHERE starts_with(file_path, 'landing/logs/')
)
WHERE length(word) > 0
GROUP BY word

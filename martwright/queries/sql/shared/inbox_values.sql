-- Every value of every CSV file that is not broken. Record 0 is the header and positions count from 1.
WITH texts AS (
    SELECT file_id, regexp_replace(file_text, '^\x{FEFF}', '') || chr(10) AS text
    FROM inbox_files WHERE ends_with(file_name, '.csv')
), scanned AS (
    SELECT *, regexp_extract_all(text, '("([^"]|"")*"|[^",\r\n]*)(,|\r\n|\r|\n)') AS tokens FROM texts
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM scanned WHERE array_to_string(tokens, '') = text
), lines AS (
    SELECT file_id, token_no, regexp_replace(token, '(,|\r\n|\r|\n)$', '') AS written,
           count(*) FILTER (NOT ends_with(token, ',')) OVER (
               PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
), filled AS (
    SELECT * FROM lines QUALIFY written <> '' OR count(*) OVER (PARTITION BY file_id, line) > 1
), numbered AS (
    SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
           row_number() OVER (PARTITION BY file_id, line ORDER BY token_no) AS position,
           IF(starts_with(written, '"'), replace(substr(written, 2, length(written) - 2), '""', '"'), written) AS cell
    FROM filled
)
SELECT * FROM numbered
QUALIFY max(position) OVER (PARTITION BY file_id) = count(*) FILTER (record_no = 0) OVER (PARTITION BY file_id)

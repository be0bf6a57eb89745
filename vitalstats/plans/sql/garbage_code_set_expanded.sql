-- Garbage codes with each range X-Y listed as every letter-and-two-digit code from X to Y.
WITH r AS (
    SELECT row,
           max(value) FILTER (WHERE col = 1) AS cause,
           max(value) FILTER (WHERE col = 2) AS icd10
    FROM workbook_cells
    WHERE path = 'raw/cause_icd_code_map_2024.xlsx' AND sheet_index = 1 AND row > 2 AND col IN (1, 2)
    GROUP BY row
), p AS (
    SELECT cause, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS piece
    FROM r, unnest(string_split(regexp_replace(icd10, '\.[0-9]', '', 'g'), ',')) AS t(piece)
    WHERE cause LIKE '%Garbage%'
), e AS (
    SELECT cause,
           [regexp_replace(x, '^\s+|\s+$', '', 'g') FOR x IN string_split(piece, '-')] AS ends
    FROM p WHERE piece <> ''
), k AS (
    SELECT cause, ends,
           len(ends) = 2 AND regexp_full_match(ends[1], '[A-Z][0-9]{2}')
               AND regexp_full_match(ends[2], '[A-Z][0-9]{2}') AS ranged
    FROM e
), n AS (
    SELECT cause, ends, ranged,
           CASE WHEN ranged THEN (ascii(ends[1][1]) - 65) * 100 + CAST(ends[1][2:3] AS INTEGER) END AS lo,
           CASE WHEN ranged THEN (ascii(ends[2][1]) - 65) * 100 + CAST(ends[2][2:3] AS INTEGER) END AS hi
    FROM k
), codes AS (
    SELECT cause, chr(CAST(v // 100 + 65 AS INTEGER)) || lpad(CAST(v % 100 AS VARCHAR), 2, '0') AS code
    FROM n, unnest(range(lo, hi + 1)) AS t(v)
    WHERE ranged AND lo <= hi
    UNION ALL
    SELECT cause, x AS code
    FROM n, unnest(ends) AS t(x)
    WHERE NOT (ranged AND lo <= hi) AND x <> ''
)
SELECT DISTINCT cause, code FROM codes

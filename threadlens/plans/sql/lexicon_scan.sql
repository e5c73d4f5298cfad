-- One valence per token; the last entry wins.
SELECT fields[1] AS token, arg_max(TRY_CAST(fields[2] AS DOUBLE), line_no) AS valence
FROM (SELECT line_no, string_split(trim(line_text, E' \t\r\n'), E'\t') AS fields FROM lexicon_lines)
WHERE regexp_full_match(fields[2], '[+-]?[0-9]+(\.[0-9]+)?')
GROUP BY ALL

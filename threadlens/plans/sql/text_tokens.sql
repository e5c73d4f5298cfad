-- Every numbered token of every text, with its valence in context, in decimal arithmetic.
-- uses: text_plain, lexicon_scan
WITH pieces AS (
    SELECT origin, _Id, unnest(cut) AS piece, generate_subscripts(cut, 1) AS piece_no
    FROM (SELECT *, string_split_regex(plain_text, '[\t-\r\x{85}\p{Z}]+') AS cut FROM text_plain)
), tokens AS (
    SELECT origin, _Id,
           row_number() OVER (PARTITION BY origin, _Id ORDER BY piece_no) AS token_no,
           trim(piece, '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~') AS core,
           CASE WHEN length(core) >= 2 THEN core ELSE piece END AS token,
           regexp_matches(token, '\p{Lu}') AND NOT regexp_matches(token, '\p{Ll}') AS is_upper
    FROM pieces
    WHERE length(piece) >= 2
), marked AS (
    SELECT origin, _Id, token_no, t.token,
           CASE WHEN is_upper AND NOT bool_and(is_upper) OVER whole THEN 0.733 ELSE 0 END AS shout,
           CASE m.kind WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 END AS degree,
           CASE WHEN degree IS NULL THEN CAST(nullif(l.valence, 0) AS DECIMAL(20, 5)) END AS listed,
           CASE WHEN l.token IS NULL THEN coalesce(degree + shout, 0) ELSE 0 END AS shift,
           CASE WHEN l.token IS NULL AND degree IS NULL
                 AND (m.kind = 'negator' OR contains(lower(t.token), 'n''t'))
                THEN -0.74 ELSE 1.00 END AS factor,
           min(token_no) FILTER (lower(t.token) = 'but') OVER whole AS turn
    FROM tokens t
    LEFT JOIN lexicon_scan l ON l.token = lower(t.token)
    LEFT JOIN modifier_words m ON m.word = lower(t.token)
    WINDOW whole AS (PARTITION BY origin, _Id)
), steps AS (
    SELECT *,
           listed + sign(listed) * shout AS v0,
           (v0 + sign(v0) * lag(shift, 1, 0) OVER back) * lag(factor, 1, 1) OVER back AS v1,
           (v1 + sign(v1) * lag(shift, 2, 0) OVER back * 0.95) * lag(factor, 2, 1) OVER back AS v2,
           (v2 + sign(v2) * lag(shift, 3, 0) OVER back * 0.9) * lag(factor, 3, 1) OVER back AS v3
    FROM marked
    WINDOW back AS (PARTITION BY origin, _Id ORDER BY token_no)
)
SELECT origin, _Id, token_no, token,
       v3 * CASE WHEN token_no < turn THEN 0.5 WHEN token_no > turn THEN 1.5 ELSE 1.0 END AS valence
FROM steps

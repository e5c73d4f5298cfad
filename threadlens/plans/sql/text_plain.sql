-- The plain text of every post body and comment. Only common entity names are known here.
WITH texts AS (
    SELECT 'post' AS origin, _Id, _Body AS html FROM forum_posts
    UNION
    SELECT 'comment', _Id, _Text FROM forum_comments
), stripped AS (
    SELECT origin, _Id, regexp_replace(
        coalesce(html, ''),
        replace(
            '(?s)<!--.*?-->'
            || '|(?i:<script(?:>|[\s/]REST).*?</script\s*>)'
            || '|(?i:<style(?:>|[\s/]REST).*?</style\s*>)'
            || '|<[A-Za-z/!?]REST',
            'REST', $$(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*>$$
        ),
        '', 'g'
    ) AS text
    FROM texts
), pieces AS (
    SELECT origin, _Id, unnest(cut) AS piece, generate_subscripts(cut, 1) AS piece_no
    FROM (SELECT *, [''] || regexp_extract_all(text, '&#?\w+;|&|[^&]+') AS cut FROM stripped)
), numbered AS (
    SELECT *, CASE
        WHEN regexp_full_match(piece, '&#[0-9]+;') THEN TRY_CAST(piece[3:-2] AS INTEGER)
        WHEN regexp_full_match(piece, '(?i)&#x[0-9a-f]+;') THEN TRY_CAST('0x' || piece[4:-2] AS INTEGER)
    END AS point
    FROM pieces
), entities(piece, meaning) AS (
    VALUES ('&amp;', '&'), ('&AMP;', '&'), ('&lt;', '<'), ('&LT;', '<'), ('&gt;', '>'),
           ('&GT;', '>'), ('&quot;', '"'), ('&QUOT;', '"'), ('&apos;', ''''), ('&nbsp;', chr(160)),
           ('&mdash;', '—'), ('&hellip;', '…'), ('&middot;', '·'), ('&copy;', '©'), ('&COPY;', '©'),
           ('&eacute;', 'é')
)
SELECT origin, _Id, string_agg(
    CASE WHEN point BETWEEN 1 AND 1114111 AND point NOT BETWEEN 55296 AND 57343 THEN chr(point)
         ELSE coalesce(meaning, piece) END,
    '' ORDER BY piece_no
) AS plain_text
FROM numbered
LEFT JOIN entities USING (piece)
GROUP BY origin, _Id

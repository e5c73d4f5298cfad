-- The four scores and two flags of every post body and comment.
-- uses: text_plain, text_tokens
WITH sums AS (
    SELECT origin, _Id,
           coalesce(sum(valence), 0) AS net,
           coalesce(sum(valence + 1) FILTER (valence > 0), 0) AS up,
           coalesce(sum(1 - valence) FILTER (valence < 0), 0) AS down,
           count(*) FILTER (coalesce(valence, 0) = 0) AS flat
    FROM text_tokens
    GROUP BY ALL
), stressed AS (
    SELECT origin, _Id,
           length(plain_text) - length(replace(plain_text, '!', '')) AS cries,
           length(plain_text) - length(replace(plain_text, '?', '')) AS asks,
           least(cries, 4) * 0.292
               + CASE WHEN asks > 3 THEN 0.96 WHEN asks > 1 THEN asks * 0.18 ELSE 0 END AS stress,
           CAST(net + sign(net) * stress AS DOUBLE) AS s,
           CAST((up + if(up > down, stress, 0)) * 1000000000000 AS HUGEINT) AS p,
           CAST((down + if(down > up, stress, 0)) * 1000000000000 AS HUGEINT) AS n,
           CAST(flat AS HUGEINT) * 1000000000000 AS z,
           p + n + z AS whole
    FROM text_plain
    LEFT JOIN sums USING (origin, _Id)
)
SELECT origin, _Id,
       coalesce((2000 * n + whole) // (2 * whole), 0) / 1000 AS negative,
       coalesce((2000 * p + whole) // (2 * whole), 0) / 1000 AS positive,
       coalesce((2000 * z + whole) // (2 * whole), 0) / 1000 AS neutral,
       coalesce(round(s / sqrt(s * s + 15), 4), 0) AS compound,
       CAST(compound > 0.05 AS INTEGER) AS overall_is_positive,
       CAST(compound < -0.05 AS INTEGER) AS overall_is_negative
FROM stressed

-- The columns and size of the Posts table.
SELECT CAST(count(*) AS INTEGER) AS column_count,
       string_agg(column_name, ',' ORDER BY column_name) AS column_names,
       (SELECT count(*) FROM forum_posts) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT _AcceptedAnswerId FROM forum_posts))
           AS distinct_accepted_ids
FROM (DESCRIBE forum_posts)

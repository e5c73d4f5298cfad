-- Every tag's count once all posts have arrived.
-- uses: post_tags
SELECT _Tags, count(*) AS counts, min(_CreationDate) AS first_seen, max(_CreationDate) AS last_seen
FROM post_tags
GROUP BY _Tags

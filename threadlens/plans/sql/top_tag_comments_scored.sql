-- One row per comment row and top tag of its post.
-- uses: top_tag_posts, comment_sentiment_scores
SELECT p.post_kind, c._Id, c._PostId, c._Text, p._Tags, c.* EXCLUDE (_Id, _PostId, _Text)
FROM comment_sentiment_scores c
JOIN top_tag_posts p ON p._Id = c._PostId

-- One row per post and occurrence of a tag.
SELECT _Id, _PostTypeId, _OwnerUserId, _CreationDate,
       unnest(string_split(regexp_replace(regexp_replace(_Tags, '^<', ''), '>$', ''), '><')) AS _Tags
FROM forum_posts
WHERE forum_posts._Tags <> ''

-- The 100 users with the highest reputation.
SELECT * FROM forum_users ORDER BY _Reputation DESC NULLS LAST, _Id LIMIT 100

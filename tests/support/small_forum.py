"""Synthetic forum dataset, small enough to verify by hand."""

from tests.support import tables

POST_COLUMNS = (
    "_Id",
    "_PostTypeId",
    "_ParentId",
    "_AcceptedAnswerId",
    "_OwnerUserId",
    "_Tags",
    "_Body",
)
POSTS = [
    (1, 1, None, 11, 1, "<python><spark>", "<p>good</p>"),
    (2, 1, None, 13, 2, "<python>", "<p>bad</p>"),
    (3, 1, None, None, None, "<c++><python>", "plain text"),
    (4, 1, None, 99, 3, "", None),
    (5, 1, None, 11, 1, "<spark>", "great"),
    (11, 2, 1, None, 2, None, "<p>great</p>"),
    (12, 2, 1, None, 3, None, "not good"),
    (13, 2, 2, None, 2, None, "good"),
    (14, 2, 2, None, None, None, "bad"),
    (15, 2, 3, None, 9, None, "good"),
    (16, 2, 77, None, 1, None, "bad"),
    (20, 5, None, None, 1, "<wiki>", "plain text"),
]
USER_COLUMNS = ("_Id", "_DisplayName", "_Reputation", "_UpVotes", "_DownVotes")
USERS = [
    (1, ' Ann, "the" \\ first ', 500, 10, 0),
    (2, "Bo", 900, 30, 10),
    (3, "Cy", 500, 8, 4),
    (4, "Di", 999, 1, 1),
]
COMMENT_COLUMNS = ("_Id", "_PostId", "_Text")
COMMENTS = [
    (101, 1, "good"),
    (102, 1, "bad"),
    (103, 11, "great"),
    (104, 15, None),
    (105, 88, "good"),
    (106, 4, "good"),
    (107, 2, "great"),
]


def write(folder):
    return tables.write_data_folder(
        folder,
        forum_posts=[dict(zip(POST_COLUMNS, row)) for row in POSTS],
        forum_users=[dict(zip(USER_COLUMNS, row)) for row in USERS],
        forum_comments=[dict(zip(COMMENT_COLUMNS, row)) for row in COMMENTS],
    )

"""Schemas for the tables that the library reads and writes.

Column ``_X`` of a forum table holds attribute ``X`` of the XML export.
"""

from enum import IntEnum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class PostType(IntEnum):
    """The ``_PostTypeId`` values used by the analyses."""

    QUESTION = 1
    ANSWER = 2


def _table(*column_groups: tuple[DataType, str]) -> StructType:
    """Build a schema from (data type, space-separated column names) pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )


POSTS = _table(
    (
        LongType(),
        "_Id _PostTypeId _ParentId _AcceptedAnswerId _OwnerUserId _LastEditorUserId",
    ),
    (LongType(), "_AnswerCount _CommentCount _FavoriteCount _Score _ViewCount"),
    (
        StringType(),
        "_Body _Tags _Title _ContentLicense _OwnerDisplayName _LastEditorDisplayName",
    ),
    (TimestampType(), "_CreationDate _ClosedDate _CommunityOwnedDate"),
    (TimestampType(), "_LastActivityDate _LastEditDate"),
)
COMMENTS = _table(
    (LongType(), "_Id _PostId _UserId _Score"),
    (StringType(), "_Text _UserDisplayName _ContentLicense"),
    (TimestampType(), "_CreationDate"),
)
USERS = _table(
    (LongType(), "_Id"),
    (StringType(), "_DisplayName"),
    (LongType(), "_Reputation _UpVotes _DownVotes _Views"),
    (TimestampType(), "_CreationDate _LastAccessDate"),
    (StringType(), "_AboutMe"),
)
BADGES = _table(
    (LongType(), "_Id _UserId _Class"),
    (StringType(), "_Name"),
    (TimestampType(), "_Date"),
    (BooleanType(), "_TagBased"),
)
TAGS = _table(
    (LongType(), "_Id _Count _ExcerptPostId _WikiPostId"),
    (StringType(), "_TagName"),
)

# Export table schemas, keyed by XML file name.
EXPORT_TABLES = {
    "Badges": BADGES,
    "Comments": COMMENTS,
    "Posts": POSTS,
    "Tags": TAGS,
    "Users": USERS,
}

LINES = _table(
    (StringType(), "file_name"), (LongType(), "line_no"), (StringType(), "line_text")
)
LOUNGE_POSTS = _table((LongType(), "_Id"), (StringType(), "_Body"))
MODIFIER_WORDS = _table((StringType(), "word kind"))

# Bean shape features, spelled as in the source files, followed by the six used in plots.
BEAN_FEATURES = (
    "Area",
    "Perimeter",
    "MajorAxisLength",
    "MinorAxisLength",
    "AspectRation",
    "Eccentricity",
    "ConvexArea",
    "Solidity",
    "roundness",
    "Compactness",
)
PLOTTED_FEATURES = (
    "Area",
    "Perimeter",
    "AspectRation",
    "Eccentricity",
    "roundness",
    "Compactness",
)
BEAN_LABEL = "Class"
BEAN_COLUMNS = _table(
    (DoubleType(), " ".join(BEAN_FEATURES)), (StringType(), BEAN_LABEL)
)
BEAN_SAMPLES = StructType([StructField("sample_id", LongType()), *BEAN_COLUMNS])

"""Join questions, answers and comments.

Answers inherit tags from their question, and comments from their post. Passing ``None`` for
``tags`` selects all tags. Tags are kept in a single array column, ``tag_list``, through joins and
exploded last, so each text is shuffled and scored once regardless of how many tags it has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, explode, lit, size, when

from threadlens.functions.binding import evaluate_once
from threadlens.functions.tags import parse_tags
from threadlens.operators.ranking import top_n_rows
from threadlens.operators.sieve import KeySet
from threadlens.operators.skew import salted_join
from threadlens.schemas import PostType

Tags = Sequence[str] | None


def is_post_type(post_type: PostType | int) -> Column:
    """Return a predicate for a post type. Raise ``ValueError`` unless it is question or answer."""
    return col("_PostTypeId") == PostType(post_type).value


def post_kind() -> Column:
    """Return a column labelling each post as ``question``, ``answer`` or ``other``."""
    return (
        when(is_post_type(PostType.QUESTION), "question")
        .when(is_post_type(PostType.ANSWER), "answer")
        .otherwise("other")
        .alias("post_kind")
    )


def questions(posts: DataFrame) -> DataFrame:
    """Filter posts to questions."""
    return posts.filter(is_post_type(PostType.QUESTION))


def answers(posts: DataFrame) -> DataFrame:
    """Filter posts to answers."""
    return posts.filter(is_post_type(PostType.ANSWER))


def per_tag(df: DataFrame, once: bool = False) -> DataFrame:
    """Explode ``tag_list`` into ``_Tags``, deduplicating each row's tags if ``once`` is set."""
    tags = array_distinct("tag_list") if once else col("tag_list")
    return df.drop("_Tags").withColumn("_Tags", explode(tags)).drop("tag_list")


def tagged_questions(posts: DataFrame, tags: Tags) -> DataFrame:
    """Return questions that have any of ``tags``, with the matching tags in ``tag_list``."""
    tag_list = evaluate_once(parse_tags(col("_Tags"), tags), "tag_list")
    return questions(posts).select("*", tag_list).filter(size("tag_list") > 0)


def join_parent_question(
    answers_df: DataFrame,
    questions_df: DataFrame,
    *columns: Column | str,
    asked_bound: int | None = None
) -> DataFrame:
    """Inner join answers to their parent questions, adding the given question columns."""
    parents = questions_df.select(col("_Id").alias("_ParentId"), *columns)
    return salted_join(answers_df, parents, "_ParentId", few_bound=asked_bound)


def tagged_answers(posts: DataFrame, tags: Tags) -> DataFrame:
    """Return answers to ``tagged_questions``, accepted or not, with the question's ``tag_list``."""
    return join_parent_question(
        answers(posts), tagged_questions(posts, tags), "tag_list"
    )


def get_tagged_posts(posts: DataFrame, tags: Tags) -> DataFrame:
    """Union ``tagged_questions`` and ``tagged_answers``, adding a ``post_kind`` column."""
    tagged_posts = tagged_questions(posts, tags).unionByName(
        tagged_answers(posts, tags)
    )
    return tagged_posts.select("*", post_kind())


def get_tagged_comments(comments: DataFrame, posts: DataFrame, tags: Tags) -> DataFrame:
    """Join comments to ``get_tagged_posts``, adding the post's ``post_kind`` and ``tag_list``."""
    tagged_posts = get_tagged_posts(posts, tags).select(
        col("_Id").alias("_PostId"), "post_kind", "tag_list"
    )
    return salted_join(comments, tagged_posts, "_PostId")


def explode_posts_by_tag(
    posts: DataFrame, post_type: PostType, tags: Tags, limit: int | None = None
) -> DataFrame:
    """Return one row per post of ``post_type`` and matching tag. A limit keeps the lowest ids."""
    select_posts = (
        tagged_questions if PostType(post_type) is PostType.QUESTION else tagged_answers
    )
    return top_n_rows(per_tag(select_posts(posts, tags)), ["_Id", "_Tags"], limit)


def _get_accepted_answer_ids(posts: DataFrame) -> DataFrame:
    return posts.select(col("_AcceptedAnswerId").alias("_Id")).dropna().distinct()


def filter_accepted(df: DataFrame, posts: DataFrame) -> DataFrame:
    """Keep rows whose ``_Id`` is an accepted answer id in ``posts``, without shuffling the rest."""
    return KeySet.of(_get_accepted_answer_ids(posts)).keep(df)


def get_accepted_answers(posts: DataFrame, limit: int | None = None) -> DataFrame:
    """Return each accepted answer once, with all columns. A limit keeps the lowest ids."""
    return top_n_rows(filter_accepted(posts, posts), ["_Id"], limit)


def mark_accepted(df: DataFrame, posts: DataFrame) -> DataFrame:
    """Add an ``is_accepted`` flag, true where ``_Id`` is an accepted answer id in ``posts``."""
    accepted_flags = _get_accepted_answer_ids(posts).withColumn(
        "is_accepted", lit(True)
    )
    return df.join(accepted_flags, "_Id", "left").fillna(False, ["is_accepted"])

"""Find experts: the top answerers in each tag and the users with the highest reputation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    try_divide,
)

from threadlens.operators import tone
from threadlens.operators.ranking import top_n_rows, top_per_group
from threadlens.operators.sizing import broadcast_if_small
from threadlens.operators.skew import salted_join
from threadlens.operators.threads import (
    Tags,
    answers,
    filter_accepted,
    mark_accepted,
    per_tag,
    tagged_answers,
)
from threadlens.sentiment import Scorer
from threadlens.storage.scratch import materialize

EXPERTS_PER_TAG = 50
TOP_USERS = 100

COHORT_MEASURES = (
    "total_accepted_answers",
    "average_compound",
    "average_negative",
    "average_neutral",
    "average_positive",
    "UpVotesToDownVotes",
)


def vote_ratio() -> Column:
    """Return a user's ratio of up-votes to down-votes, or null if there are no down-votes."""
    return try_divide("_UpVotes", "_DownVotes").alias("UpVotesToDownVotes")


def most_negative_first() -> list[Column]:
    """Return the sort order for the ``reputation_experts`` report."""
    return [desc("average_negative"), asc("UserId")]


def get_top_users(users: DataFrame, limit: int | None = TOP_USERS) -> DataFrame:
    """Return the users with the highest reputation. Nulls sort last; ties go to the lower id."""
    return top_n_rows(users, [desc_nulls_last("_Reputation"), "_Id"], limit)


def reputation_experts(
    users: DataFrame, posts: DataFrame, scorer: Scorer, limit: int | None = TOP_USERS
) -> DataFrame:
    """Aggregate sentiment per top user across all post types. Only their posts are scored."""
    experts_df = get_top_users(users, limit).select(
        col("_Id").alias("_OwnerUserId"), "_DisplayName", vote_ratio()
    )
    expert_posts_df = salted_join(
        posts, experts_df, "_OwnerUserId", few_bound=limit or None
    )
    return (
        scorer.ensure_sentiment(expert_posts_df, "_Body")
        .groupBy(*experts_df.columns)
        .agg(*tone.total_aggregates())
        .select(
            col("_OwnerUserId").alias("UserId"),
            "_DisplayName",
            *tone.averages_from_totals(),
            "total_positive",
            "total_negative",
            "UpVotesToDownVotes",
            col("text_count").alias("post_count"),
        )
    )


def find_tag_experts(
    users: DataFrame,
    posts: DataFrame,
    scorer: Scorer,
    tags: Tags,
    limit: int = EXPERTS_PER_TAG,
    accepted_only: bool = False,
) -> DataFrame:
    """Return the top ``limit`` owners per tag by number of answers, or of accepted answers.

    The result has ``_Tags``, the user's ``_Id``, ``_DisplayName`` and vote ratio, ``expert_rank``,
    ``answer_count``, and the number (``counted``) and mean sentiment of the qualifying answers.
    Ties go to the lower id. Owners missing from ``users`` occupy a rank but are then dropped.

    Ranking uses only ids, so only the top-ranked owners' answers need to be scored.
    """
    key_cols = ["_Tags", "_OwnerUserId"]
    answers_df = tagged_answers(posts, tags).dropna(subset=["_OwnerUserId"])
    is_counted = col("is_accepted") if accepted_only else lit(True)
    answer_counts_df = (
        per_tag(mark_accepted(answers_df, posts) if accepted_only else answers_df)
        .groupBy(*key_cols)
        .agg(count("*").alias("answer_count"), count_if(is_counted).alias("counted"))
        .filter(col("counted") > 0)
    )
    order_by = [desc("counted"), "_OwnerUserId"]
    top_owners_df = materialize(
        top_per_group(answer_counts_df, ["_Tags"], order_by, limit, "expert_rank")
    )
    max_experts = top_owners_df.count() if tags is None else len(tags) * limit

    owner_ids_df = top_owners_df.select("_OwnerUserId")
    expert_answers_df = salted_join(
        answers(posts), owner_ids_df, "_OwnerUserId", "left_semi", few_bound=max_experts
    )
    if accepted_only:
        expert_answers_df = filter_accepted(expert_answers_df, posts)
    scored_df = scorer.ensure_sentiment(expert_answers_df, "_Body")
    experts_df = (
        tone.aggregate_posts_by_tag(scored_df, posts, tags, by=["_OwnerUserId"])
        .join(broadcast_if_small(top_owners_df, max_experts), key_cols)
        .withColumnRenamed("_OwnerUserId", "_Id")
    )
    return users.join(broadcast_if_small(experts_df, max_experts), "_Id").select(
        "_Tags",
        "_Id",
        "_DisplayName",
        "expert_rank",
        "answer_count",
        "counted",
        *tone.averages_from_totals(),
        vote_ratio(),
    )


def compute_cohort_averages(experts_df: DataFrame, tags_df: DataFrame) -> DataFrame:
    """Return the expert count and unweighted ``COHORT_MEASURES`` means per tag in ``tags_df``."""
    avg_exprs = [avg(measure).alias(f"avg_{measure}") for measure in COHORT_MEASURES]
    cohorts_df = experts_df.groupBy("_Tags").agg(
        count("*").alias("expert_count"), *avg_exprs
    )
    return (
        tags_df.select("_Tags")
        .join(cohorts_df, "_Tags", "left")
        .fillna(0, ["expert_count"])
    )

"""Detect duplicate and orphaned keys, which silently fan out or drop rows in the report's joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.functions.text import row_digest
from answerpace.operators.cleaning import union_by_name
from answerpace.operators.lookups import with_keys
from answerpace.operators.threads import is_answer, is_question
from answerpace.workspace import materialize


def audit_keys(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per ``problem`` and ``key_value``, with the affected ``row_count``.

    * ``repeated_post``, ``repeated_user``: a duplicate id whose rows are identical;
    * ``conflicting_post``, ``conflicting_user``: a duplicate id whose rows differ;
    * ``missing_answer``, ``missing_question``, ``missing_owner``: an orphaned foreign key;
    * ``shared_answer``: an answer accepted by different questions.

    All occurrences of an id are unioned and aggregated once, using only the id columns, to avoid a
    join per check. Full rows are compared only for duplicate ids.
    """
    violations = materialize(
        union_by_name(_post_problems(posts), _user_problems(posts, users)), "problems"
    )
    foreign_key_violations = violations.filter(
        ~F.col("problem").isin("repeated_post", "repeated_user")
    )
    return union_by_name(
        foreign_key_violations,
        _classify_duplicates(posts, violations, "post"),
        _classify_duplicates(users, violations, "user"),
    )


def _post_problems(posts: DataFrame) -> DataFrame:
    key_occurrences = union_by_name(
        posts.select(
            F.col("id").alias("key_value"), F.lit(True).alias("holds"), "posttypeid"
        ),
        posts.filter(is_question()).select(
            F.col("acceptedanswerid").alias("key_value"),
            F.lit(True).alias("accepts"),
            F.col("id").alias("question_id"),
        ),
        posts.filter(is_answer()).select(
            F.col("parentid").alias("key_value"), F.lit(True).alias("replies")
        ),
    )
    acceptance_count = F.count("accepts")
    reply_count = F.count("replies")
    return _run_key_checks(
        key_occurrences,
        {
            "repeated_post": F.when(F.count("holds") > 1, F.count("holds")),
            "missing_answer": F.when(F.count_if(is_answer()) == 0, acceptance_count),
            "shared_answer": F.when(
                F.min("question_id") < F.max("question_id"), acceptance_count
            ),
            "missing_question": F.when(F.count_if(is_question()) == 0, reply_count),
        },
    )


def _user_problems(posts: DataFrame, users: DataFrame) -> DataFrame:
    key_occurrences = union_by_name(
        users.select(F.col("id").alias("key_value"), F.lit(True).alias("holds")),
        posts.filter(is_answer()).select(
            F.col("owneruserid").alias("key_value"), F.lit(True).alias("owns")
        ),
    )
    return _run_key_checks(
        key_occurrences,
        {
            "repeated_user": F.when(F.count("holds") > 1, F.count("holds")),
            "missing_owner": F.when(F.count("holds") == 0, F.count("owns")),
        },
    )


def _run_key_checks(key_occurrences: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Run aggregate ``checks`` per key. Each yields the affected row count if the key fails it."""
    return (
        key_occurrences.filter(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(*[check.alias(problem) for problem, check in checks.items()])
        .unpivot("key_value", list(checks), "problem", "row_count")
        .filter(F.col("row_count") > 0)
        .select("problem", "key_value", "row_count")
    )


def _classify_duplicates(
    df: DataFrame, violations: DataFrame, entity: str
) -> DataFrame:
    """Classify a table's duplicate ids by whether their rows are identical or conflicting."""
    duplicate_ids = violations.filter(F.col("problem") == f"repeated_{entity}").select(
        F.col("key_value").alias("id")
    )
    versions = (
        with_keys(df, duplicate_ids).groupBy("id", row_digest(df.columns)).count()
    )
    problem = F.when(F.count("*") == 1, f"repeated_{entity}").otherwise(
        f"conflicting_{entity}"
    )
    return versions.groupBy(F.col("id").alias("key_value")).agg(
        problem.alias("problem"), F.sum("count").alias("row_count")
    )

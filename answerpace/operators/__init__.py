"""Reusable DataFrame transformations from which the jobs are composed."""

from answerpace.operators.cleaning import (
    drop_blank_keys,
    skip_bad_timestamps,
    tagged_union,
)
from answerpace.operators.pairs import (
    accepted_pairs,
    drop_ownerless,
    filter_min_delay,
    join_accepted_answers,
    kept_pairs,
    select_answers,
    select_questions,
)
from answerpace.operators.responders import (
    count_by_owner,
    delay_stats,
    having_min_answers,
    join_then_aggregate,
    join_user_profile,
    mean_delay_by_owner,
    sort_by_mean_delay,
    top_k,
)
from answerpace.operators.threads import sample_threads
from answerpace.operators.users import pick_display_name, project_users

__all__ = [
    "accepted_pairs",
    "count_by_owner",
    "delay_stats",
    "drop_blank_keys",
    "drop_ownerless",
    "filter_min_delay",
    "having_min_answers",
    "join_accepted_answers",
    "join_then_aggregate",
    "join_user_profile",
    "kept_pairs",
    "mean_delay_by_owner",
    "pick_display_name",
    "project_users",
    "sample_threads",
    "select_answers",
    "select_questions",
    "skip_bad_timestamps",
    "sort_by_mean_delay",
    "tagged_union",
    "top_k",
]

"""The fastest-responder report as a single Spark SQL statement."""

from pyspark.sql import DataFrame, SparkSession

from answerpace.operators.pairs import MIN_DELAY_MINUTES
from answerpace.operators.responders import MIN_ANSWERS

# As in the DataFrame version: the single-element explode avoids parsing each date twice, duplicates
# are pre-aggregated before the join, and the null-safe join lets Spark split a skewed user id.
FAST_RESPONDERS_STATEMENT = r"""
WITH dated AS (
    SELECT try_cast(id AS BIGINT) AS id,
           try_cast(posttypeid AS BIGINT) AS posttypeid,
           try_cast(acceptedanswerid AS BIGINT) AS acceptedanswerid,
           try_cast(owneruserid AS BIGINT) AS owneruserid,
           explode(array(
               CASE WHEN creationdate RLIKE r'\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}\z'
                    THEN unix_seconds(try_cast(creationdate || 'Z' AS TIMESTAMP_LTZ))
               END
           )) AS created
    FROM IDENTIFIER(:posts)
),
acceptances AS (
    SELECT acceptedanswerid AS answer_id, created AS asked, count(*) AS question_rows
    FROM dated
    WHERE posttypeid = 1
    GROUP BY ALL
),
replies AS (
    SELECT id AS answer_id, owneruserid, created AS answered, count(*) AS answer_rows
    FROM dated
    WHERE posttypeid = 2 AND owneruserid IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT owneruserid, answered - asked AS delay, question_rows * answer_rows AS weight
    FROM acceptances JOIN replies USING (answer_id)
),
responders AS (
    SELECT owneruserid,
           sum(CAST(delay AS DECIMAL(38, 0)) * weight) AS delay_total,
           sum(weight) AS answers_count
    FROM pairs
    WHERE delay / 60 > :min_delay_minutes
    GROUP BY owneruserid
    HAVING answers_count >= :min_answers
)
SELECT responders.owneruserid,
       CAST(responders.delay_total AS DOUBLE) / (responders.answers_count * 60D) AS mean_time_delta,
       responders.answers_count,
       profiles.displayname,
       try_cast(profiles.reputation AS BIGINT) AS reputation
FROM responders
JOIN IDENTIFIER(:users) AS profiles ON responders.owneruserid <=> try_cast(profiles.id AS BIGINT)
ORDER BY mean_time_delta, owneruserid, displayname, reputation
"""


def fast_responders_sql(
    spark: SparkSession,
    posts_table: str = "posts",
    users_table: str = "users",
    min_delay_minutes: float = MIN_DELAY_MINUTES,
    min_answers: int = MIN_ANSWERS,
) -> DataFrame:
    """Run the report query against the named tables or views, without persisting anything."""
    query_params = {
        "posts": posts_table,
        "users": users_table,
        "min_delay_minutes": float(min_delay_minutes),
        "min_answers": min_answers,
    }
    return spark.sql(FAST_RESPONDERS_STATEMENT, args=query_params)

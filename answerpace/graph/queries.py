"""Graph queries over the posts table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from answerpace.graph import components, cores, expertise, stand_ins, tag_areas
from answerpace.graph.links import help_links
from answerpace.sources.files import read_table


def expertise_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank over the links from askers to their accepted responders.

    Unlike an answer count, it gives more weight to helping users who themselves help others.
    """
    return expertise.expertise_rank(help_links(read_table(spark, data_dir, "posts")))


def help_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component in the help graph.

    A small component with many pairs indicates users who only accept each other's answers.
    """
    return components.help_components(help_links(read_table(spark, data_dir, "posts")))


def help_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's degree and core number in the help graph.

    A high core number requires well-connected neighbours, so it identifies the site's key users.
    """
    return cores.help_core(help_links(read_table(spark, data_dir, "posts")))


def similar_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each responder, find up to five others whose tag sets overlap theirs by at least half.

    These are candidate substitutes when that responder is unavailable.
    """
    return stand_ins.similar_responders(read_table(spark, data_dir, "posts"))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's community and its mean delay relative to the community mean.

    Tags that share responders are a fairer baseline than the whole site.
    """
    return tag_areas.tag_communities(read_table(spark, data_dir, "posts"))

"""Connected components of the messaging graph, used as randomization units for messenger experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.operators.components import connected_components
from feedgauge.operators.joins import lookup_join
from feedgauge.sources.storage import materialize
from feedgauge.sources.tables import MESSAGES


def messenger_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a circle: a connected component of the graph of two-way messaging.

    Randomizing by circle prevents spillover between experiment arms. ``circle_id`` is the smallest
    user ID in the component. A user with no mutual contacts forms a component of size one.
    """
    sender = F.col("user_id")
    receiver = F.col("reciever_id")
    lower_id = F.col("lower")
    higher_id = F.col("higher")
    edges_df = materialize(
        MESSAGES.read(spark, data_dir)
        .filter(sender != receiver)
        .groupBy(
            F.least(sender, receiver).alias("lower"),
            F.greatest(sender, receiver).alias("higher"),
        )
        .agg(
            (F.bool_or(sender < receiver) & F.bool_or(sender > receiver)).alias(
                "mutual"
            )
        )
    )
    endpoints_df = edges_df.select(
        "mutual", F.explode(F.array(lower_id, higher_id)).alias("node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(F.count_if("mutual").alias("links"))

    components_df = materialize(
        connected_components(edges_df.filter("mutual").drop("mutual"))
    )
    members_df = lookup_join(
        components_df,
        components_df.groupBy("component").agg(F.count("*").alias("size")),
        ["component"],
    )
    return degrees_df.join(members_df, "node", "left").select(
        F.col("node").alias("user_id"),
        F.coalesce("component", "node").alias("circle_id"),
        F.coalesce("size", F.lit(1)).alias("circle_size"),
        "links",
    )

"""Entity resolution for companies across ticker and name changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, trim

from barflow.operators.components import connected_components
from barflow.operators.skew import lookup_join
from barflow.session import checkpointed


def find_identity_groups(bars: DataFrame) -> DataFrame:
    """Group tickers that are linked, directly or transitively, by shared names.

    Each group is identified by its minimum ticker. Null or blank names do not create links.
    """
    listings = checkpointed(
        bars.groupBy("ticker", "name").agg(F.min("date").alias("first_date"))
    )
    named = listings.filter(trim("name") != "")
    # Linking each ticker to its name's minimum ticker gives the same connected components as
    # linking all pairs.
    anchors = checkpointed(named.groupBy("name").agg(F.min("ticker").alias("anchor")))
    components = connected_components(
        lookup_join(named, anchors, ["name"]).select("ticker", "anchor")
    )

    members = checkpointed(
        listings.groupBy("ticker")
        .agg(F.min("first_date").alias("first_date"))
        .join(components.withColumnRenamed("node", "ticker"), "ticker", "left")
        .select("ticker", "first_date", coalesce("hub", "ticker").alias("group_ticker"))
    )
    groups = members.groupBy("group_ticker").agg(
        count("*").alias("group_size"), F.min("first_date").alias("group_first_date")
    )
    return lookup_join(members, checkpointed(groups), ["group_ticker"]).select(
        "ticker", *groups.columns
    )

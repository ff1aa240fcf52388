"""Connected components of links between rows, by contraction.

In each round every row joins the one of its neighbours, or itself, that comes
first in a random order, and links are carried over to the rows joined. Links
within a group vanish, so each round works on what is still apart and a group of
any size, star or chain, is gone after a few rounds. Going back through the
rounds gives each row its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import written


def star_links(links: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same rows as `links`, at most two for each:
    of all that a row is linked to, the smallest takes over the others' links."""
    own = links.groupBy("a").agg(F.collect_set("b").alias("others"))
    least = F.least("a", F.array_min("others"))
    return (own.select(least.alias("b"), F.explode(F.array_append("others", F.col("a"))).alias("a"))
            .filter("a != b").select("a", "b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every row in `links` (a, b): the smallest id that links reach."""
    rounds = []
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        own, other = (F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("id")) for c in ("a", "b"))
        joined = written(both.groupBy("a").agg(F.least(own, F.min(other)).alias("first"))
                         .select(F.col("a").alias("id"), F.col("first.id").alias("top")), "joined")
        rounds.append(joined)
        links = (links.join(joined.toDF("a", "top_a"), "a").join(joined.toDF("b", "top_b"), "b")
                 .filter("top_a != top_b")
                 .select(F.least("top_a", "top_b").alias("a"), F.greatest("top_a", "top_b").alias("b")).distinct())
        links = written(links, "links-left")
        if links.isEmpty():
            break
    found = rounds.pop()
    while rounds:
        found = (rounds.pop().join(found.toDF("top", "higher"), "top", "left")
                 .select("id", F.coalesce("higher", "top").alias("top")))
    found = written(found, "tops")
    return found.join(found.groupBy("top").agg(F.min("id").alias("component")), "top").select("id", "component")

"""Products to recommend to each client among those they have never bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.operators.ranking import global_row_number

RECENT_DAYS = 60


def recommend_products(bought: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """client_id, rank and product_id: the ``top`` products that most others buy and the client never did.

    ``bought`` has client_id, product_id and invoice_date.  Products are
    ranked by distinct buyers; those of the last ``RECENT_DAYS`` days count
    twice, so a product on the rise comes before one that is forgotten.
    Products nobody bought come last, in the order of their ids.

    A client's purchases become places on that list, and the first free places
    are read off them.  So the work is one short list per client, not a row for
    every client and product.  A client lacking fewer products gets them all.
    """
    known = products.select(F.col("id").alias("product_id")).distinct()
    bought = bought.filter("client_id is not null").join(known, "product_id", "left_semi")
    pairs = bought.groupBy("client_id", "product_id").agg(F.max("invoice_date").alias("last")).checkpoint()
    recent = F.date_sub(F.lit(pairs.agg(F.max("last")).first()[0]), RECENT_DAYS)
    buyers = pairs.groupBy("product_id").agg((F.count(F.lit(1)) + F.count_if(F.col("last") > recent)).alias("buyers"))
    ranked = known.join(buyers, "product_id", "left").fillna(0, ["buyers"])
    places = global_row_number(ranked, [F.desc("buyers"), F.col("product_id")], "place").select("product_id", "place").checkpoint()
    size = F.lit(places.count())
    own = pairs.join(places, "product_id").groupBy("client_id").agg(F.collect_list("place").alias("own"))
    reach = F.sequence(F.lit(1).cast("bigint"), F.least(size, F.size("own") + top).cast("bigint"))
    free = own.select("client_id", F.posexplode(F.slice(F.array_except(reach, "own"), 1, top)).alias("at", "place"))
    return free.join(places, "place").select("client_id", (F.col("at") + 1).alias("rank"), "product_id")

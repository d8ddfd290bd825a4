"""Genres and people that occur together on titles more or less often than chance would have it."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.operators.keys import spread
from reelstar.plans.reference_sql import over_warehouse
from reelstar.session import scratch_path

MIN_TITLES, MIN_SHARE = 5, 500  # at least 5 titles, and one in 500


def genre_people_patterns(wh) -> DataFrame:
    """``item_1, item_2, item_3, titles, lift`` of pairs and triples (``item_3`` null in a pair).

    Sets that are frequent enough are mined by FP-growth, which never lists a title's sets one by one.
    """
    items = wh.title_genres.select("tconst", F.col("genreName").alias("item")).unionByName(
        wh.bridge_title_person.select("tconst", F.col("nconst").alias("item")))
    path = scratch_path(items.sparkSession, "title_items")
    items.write.parquet(path)
    items = items.sparkSession.read.schema(items.schema).parquet(path)
    total = items.select("tconst").distinct().count()
    least = max(MIN_TITLES, ceil(total / MIN_SHARE))
    # Only items on enough titles can be in a set. As a title has few items, there are few thousand of these at most.
    common = items.groupBy("item").count().filter(F.col("count") >= least).select("item")
    baskets = spread(items.join(F.broadcast(common), "item"), "tconst").groupBy("tconst").agg(
        F.collect_set("item").alias("items")).select("items").checkpoint()
    # Half a title less keeps the share from being rounded above the least number.
    support = min(1.0, (least - 0.5) / max(baskets.count(), 1))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets.filter(F.col("freq") >= least)
    sets = found.select(F.sort_array("items").alias("items"), F.col("freq").alias("titles")).filter("size(items) <= 3").checkpoint()
    shares = sets.filter("size(items) = 1").select(F.col("items")[0].alias("item"), (F.col("titles") / total).alias("share"))
    several = sets.filter("size(items) > 1")
    expected = several.select("items", F.explode("items").alias("item")).join(shares, "item").groupBy("items").agg(
        F.product("share").alias("expected"))
    return several.join(expected, "items").select(
        *(F.get("items", F.lit(i)).alias(f"item_{i + 1}") for i in range(3)), "titles",
        (F.col("titles") / total / F.col("expected")).alias("lift"))


GENRE_PEOPLE_PATTERNS_SQL = over_warehouse("""
SELECT item_1, item_2, NULL::VARCHAR AS item_3, titles, (titles / total) / (a.share * b.share) AS lift
FROM couples JOIN shares a ON a.item = item_1 JOIN shares b ON b.item = item_2, basket_count
UNION ALL
SELECT item_1, item_2, item_3, titles, (titles / total) / (a.share * b.share * c.share)
FROM (SELECT a.item AS item_1, b.item AS item_2, c.item AS item_3, count(*) AS titles
    FROM basket_items a JOIN basket_items b ON a.tconst = b.tconst AND a.item < b.item
    JOIN basket_items c ON b.tconst = c.tconst AND b.item < c.item GROUP BY ALL)
JOIN shares a ON a.item = item_1 JOIN shares b ON b.item = item_2 JOIN shares c ON c.item = item_3, basket_count
WHERE titles >= 5 AND titles * 500 >= total""", {
    "basket_items": "SELECT tconst, genreName AS item FROM bridge_title_genre JOIN dim_genre USING (genreKey) "
                    "UNION SELECT tconst, nconst FROM bridge_title_person",
    "basket_count": "SELECT count(DISTINCT tconst) AS total FROM basket_items",
    "shares": "SELECT item, count(*) / any_value(total) AS share FROM basket_items, basket_count GROUP BY 1",
    "couples": "SELECT a.item AS item_1, b.item AS item_2, count(*) AS titles FROM basket_items a JOIN basket_items b "
               "ON a.tconst = b.tconst AND a.item < b.item, basket_count GROUP BY ALL "
               "HAVING count(*) >= 5 AND count(*) * 500 >= any_value(total)"})

"""More like this: the titles of the same type that share most people and genres with a title."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.columns import text_eq
from reelstar.operators.ranking import top_n_per_group
from reelstar.plans.reference_sql import ci, over_warehouse
from reelstar.session import checkpoint_folder

ROLES = ["director", "writer", "actor", "actress"]
BUSY = 20  # sets of traits that more titles have are compared through the first of these titles


def title_traits(wh) -> DataFrame:
    """``tconst, kind, numVotes, people, genres`` of every rated title with people that is no episode."""
    kind = F.coalesce("titleType", F.lit(""))
    titles = wh.dim_title.select("tconst", kind.alias("kind")).filter("kind != 'tvEpisode'")
    rated = wh.fact_title_performance.filter("averageRating is not null").select("tconst", "numVotes")
    role = F.lit(False)
    for name in ROLES:
        role = role | text_eq("category", name)
    people = wh.bridge_title_person.filter(role).groupBy("tconst").agg(F.collect_set("nconst").alias("people"))
    genres = wh.title_genres.groupBy("tconst").agg(F.sort_array(F.collect_set("genreName")).alias("genres"))
    return rated.join(titles, "tconst").join(people, "tconst").join(genres, "tconst", "left").withColumn(
        "genres", F.coalesce("genres", F.array().cast("array<string>")))


def _with_sets(titles: DataFrame) -> DataFrame:
    """``tconst, numVotes, size, traits``: a title's number of traits, and those that other titles may share.

    People come first, rare ones before busy ones, then genres. The order is the same for all titles.
    """
    credits = titles.select("kind", "tconst", F.explode("people").alias("nconst"))
    counts = credits.groupBy("kind", "nconst").agg(F.count(F.lit(1)).alias("titles")).filter("titles > 1")
    people = credits.join(counts, ["kind", "nconst"]).groupBy("tconst", "kind").agg(
        F.sort_array(F.collect_set(F.struct("titles", "nconst"))).alias("shared"))
    marked = lambda mark, names: F.transform(names, lambda name: F.concat(F.lit(mark), name))
    return titles.join(people, ["tconst", "kind"]).select(
        "tconst", "kind", "numVotes", (F.size("people") + F.size("genres")).alias("size"),
        F.concat(marked("p", F.col("shared.nconst")), marked("g", F.col("genres"))).alias("traits"))


def compared_titles(titles: DataFrame, best: int, busy_from: int) -> DataFrame:
    """Pairs ``tconst, other, numVotes, similarity, shared_people``, each once, with the ``best`` of every title.

    Titles are looked up by the sets of traits that they share, starting from single people. All titles
    that have a set are compared with each other if there are few. Of many, a title that shares just this
    set with another is among its best only if it comes early among those with the set: the ones with fewer
    traits, then with more votes, are at least as similar. So these first ones suffice, and the set
    is extended by one more trait for titles that share more. No person's titles are paired with all others.
    """
    few = max(busy_from, best + 1)  # one more than asked for, as a title may come first in its own list
    level = _with_sets(titles.distinct()).withColumn("last", F.explode(F.sequence(F.lit(1), F.size("traits")))).withColumn(
        "set", F.array("kind", F.get("traits", F.col("last") - 1))).filter(F.startswith(F.get("set", F.lit(1)), F.lit("p"))).drop("kind")
    found, length = [], 1
    while True:
        level = level.checkpoint()
        if level.isEmpty():
            return reduce(DataFrame.unionByName, found or [_pairs(level, level.withColumn("rn", F.lit(0)), few, length)])
        first = top_n_per_group(level, ["set"], [F.col("size"), F.col("numVotes").desc_nulls_last(), F.col("tconst")], few + 1)
        first = first.drop("last").checkpoint()
        found.append(_pairs(level, first, few, length))
        many = first.filter(F.col("rn") > few).select("set")
        level = level.filter(F.col("last") < F.size("traits")).join(many, "set", "left_semi").withColumn(
            "last", F.explode(F.sequence(F.col("last") + 1, F.size("traits")))).withColumn(
            "set", F.array_append("set", F.get("traits", F.col("last") - 1)))
        length += 1


def _pairs(level: DataFrame, first: DataFrame, few: int, length: int) -> DataFrame:
    """Titles with the first ones of each of their sets, where no shorter or longer set yields the pair."""
    many = F.max("rn").over(Window.partitionBy("set")) > few
    others = first.select("set", many.alias("many"), F.col("tconst").alias("other"), "numVotes",
                          F.col("size").alias("other_size"), F.col("traits").alias("other_traits"))
    shared = F.size("both")
    return level.drop("numVotes").join(others, "set").filter("tconst != other").withColumn(
        "both", F.array_intersect("traits", "other_traits")).filter(
        (F.slice("both", 1, length) == F.slice("set", 2, length)) & (~F.col("many") | (shared == length))).select(
        "tconst", "other", "numVotes", (shared / (F.col("size") + F.col("other_size") - shared)).alias("similarity"),
        F.size(F.filter("both", lambda trait: F.startswith(trait, F.lit("p")))).cast("long").alias("shared_people"))


def similar_titles(wh, best: int = 10, busy_from: int = BUSY) -> DataFrame:
    """The ``best`` titles most like each rated title, by shared people and genres over all of both.

    Compared are titles of one type that share a director, writer or performer. Ties go to the title
    with more votes. Work grows with the number of credits; results do not depend on ``busy_from``.
    """
    checkpoint_folder(wh.fact_title_performance.sparkSession)
    compared = compared_titles(title_traits(wh).checkpoint(), best, busy_from)
    names = wh.dim_title.select(F.col("tconst").alias("other"), F.col("primaryTitle").alias("similar_title"))
    order = [F.col("similarity").desc(), F.col("numVotes").desc_nulls_last(), F.col("other").asc()]
    return top_n_per_group(compared, ["tconst"], order, best).join(names, "other").select(
        "tconst", F.col("other").alias("similar_tconst"), "similar_title", "similarity", "shared_people", "rn")


SIMILAR_TITLES_SQL = over_warehouse("""
SELECT s.tconst, other AS similar_tconst, primaryTitle AS similar_title, similarity, shared_people, rn::INTEGER AS rn
FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY similarity DESC, numVotes DESC NULLS LAST, other) AS rn
    FROM (SELECT s.tconst, s.other, b.numVotes, s.people AS shared_people,
            (s.people + s.genres) / (a.traits + b.traits - s.people - s.genres) AS similarity
        FROM shared_traits s JOIN trait_counts a ON a.tconst = s.tconst JOIN trait_counts b ON b.tconst = s.other)) s
JOIN dim_title d ON d.tconst = other WHERE rn <= 10""", {
    "compared_titles": "SELECT tconst, titleType, numVotes FROM fact_title_performance JOIN dim_title USING (tconst) "
                       "WHERE averageRating IS NOT NULL AND titleType IS DISTINCT FROM 'tvEpisode'",
    "traits": "SELECT DISTINCT tconst, nconst AS trait, 1 AS person FROM bridge_title_person "
              f"WHERE {ci('category')} IN ('director', 'writer', 'actor', 'actress') "
              "UNION SELECT tconst, genreKey::VARCHAR, 0 FROM bridge_title_genre",
    "typed_traits": "SELECT * FROM traits JOIN compared_titles USING (tconst)",
    "trait_counts": "SELECT tconst, numVotes, count(*) AS traits FROM typed_traits GROUP BY ALL",
    "shared_traits": "SELECT a.tconst, b.tconst AS other, sum(a.person)::BIGINT AS people, sum(1 - a.person)::BIGINT AS genres "
                     "FROM typed_traits a JOIN typed_traits b ON a.trait = b.trait AND a.person = b.person "
                     "AND a.titleType IS NOT DISTINCT FROM b.titleType AND a.tconst != b.tconst "
                     "GROUP BY ALL HAVING sum(a.person) > 0"})

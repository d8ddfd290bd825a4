"""The dimensional build: six raw feeds to eight warehouse tables.

Each builder is a lazy DataFrame transformation. Key checks that a single-process
loader would do with in-memory sets are semi- and anti-joins here, so no key set
ever passes through the Spark driver.

Skew: a few people and one long-running series carry a large share of credits
and episodes. Lookups on those keys are joins that adaptive execution splits
(``spark.sql.adaptive.skewJoin.enabled``), and every aggregate on them has a
map-side partial step, so no task receives a hot key's rows whole.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions.columns import (
    decade_label,
    era_label,
    fill_truncate,
    list_tokens,
    placeholder_name,
    present,
    text_eq,
    to_int,
)
from reelstar.operators.keys import anti_join, dense_keys, semi_join
from reelstar.schemas import (
    FIRST_YEAR,
    LAST_YEAR,
    NAME_MAX_CHARS,
    TITLE_MAX_CHARS,
    UNKNOWN_CATEGORY,
    WAREHOUSE_SCHEMAS,
)
from reelstar.sources.feeds import Feeds
from reelstar.sources.ratings import latest_ratings, parse_rating_lines


@dataclass(frozen=True)
class Warehouse:
    """The eight warehouse tables."""

    dim_time: DataFrame
    dim_title: DataFrame
    dim_genre: DataFrame
    dim_person: DataFrame
    dim_episode: DataFrame
    bridge_title_genre: DataFrame
    bridge_title_person: DataFrame
    fact_title_performance: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def with_names(self, people: DataFrame) -> DataFrame:
        """``people`` (with an nconst column) joined to their dim_person names."""
        return people.join(self.dim_person, "nconst")

    def credits_in_category(self, category: str) -> DataFrame:
        """Credits whose category equals ``category`` ignoring case and accents.

        The written bridge is partitioned by category, so the matching stored
        spellings (a handful of partition values) are resolved first and the scan
        reads only their partitions.
        """
        stored = self.bridge_title_person.select("category").distinct().filter(text_eq("category", category))
        spellings = [r[0] for r in stored.collect()]
        return self.bridge_title_person.filter(F.col("category").isin(spellings))

    @property
    def title_genres(self) -> DataFrame:
        """(tconst, genreName) pairs: the genre bridge with names resolved."""
        return self.bridge_title_genre.join(self.dim_genre, "genreKey").select("tconst", "genreName")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Open a written warehouse, one Parquet folder per table."""
        base = folder.rstrip("/")
        return cls(**{
            name: spark.read.schema(schema).parquet(f"{base}/{name}")
            for name, schema in WAREHOUSE_SCHEMAS.items()
        })


# ---------------------------------------------------------------- dimensions


def build_dim_time(spark: SparkSession, first_year: int = FIRST_YEAR,
                   last_year: int = LAST_YEAR) -> DataFrame:
    """One row per calendar year; the key counts years from 1 at ``first_year``."""
    years = spark.range(first_year, last_year + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("year")
    )
    return years.select(
        (F.col("year") - F.lit(first_year - 1)).cast("int").alias("timeKey"),
        "year",
        decade_label("year").alias("decade"),
        era_label("year").alias("era"),
    )


TITLE_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["dim_title"]]


def parse_titles(title_basics: DataFrame) -> DataFrame:
    """All that the warehouse needs of the title feed, typed: the title dimension, start year and genres."""
    return title_basics.select(
        present("tconst").alias("tconst"),
        fill_truncate("primaryTitle", "", TITLE_MAX_CHARS).alias("primaryTitle"),
        fill_truncate("originalTitle", "", TITLE_MAX_CHARS).alias("originalTitle"),
        present("titleType").alias("titleType"),
        to_int("endYear").alias("endYear"),
        to_int("runtimeMinutes").alias("runtimeMinutes"),
        to_int("startYear").alias("startYear"),
        list_tokens("genres").alias("genreNames"),
    )


def title_genre_tokens(title_basics: DataFrame) -> DataFrame:
    """(tconst, genreName) for every listed genre, a repeated genre once per title."""
    return title_basics.select(
        present("tconst").alias("tconst"),
        F.explode(list_tokens("genres")).alias("genreName"),
    )


def build_dim_title(title_basics: DataFrame) -> DataFrame:
    return parse_titles(title_basics).filter("tconst is not null").select(*TITLE_COLUMNS)


def crew_tokens(title_crew: DataFrame) -> DataFrame:
    """(tconst, nconst, category) for every director and writer token of the crew feed.

    Unpivots the two lists, so one pass over the feed yields both categories.
    """
    lists = title_crew.select(
        present("tconst").alias("tconst"),
        F.explode(F.array(
            F.struct(F.lit("director").alias("category"), list_tokens("directors").alias("people")),
            F.struct(F.lit("writer").alias("category"), list_tokens("writers").alias("people")),
        )).alias("l"),
    )
    return lists.select(
        "tconst", F.explode("l.people").alias("nconst"), F.col("l.category").alias("category")
    )


def referenced_keys(title_crew: DataFrame, title_principals: DataFrame) -> DataFrame:
    """Distinct person keys named by crew lists or principal credits, whatever the title."""
    from_crew = crew_tokens(title_crew).select("nconst")
    from_principals = title_principals.select(present("nconst").alias("nconst")).filter(
        F.col("nconst").isNotNull()
    )
    return from_crew.unionByName(from_principals).distinct()


def named_people(name_basics: DataFrame) -> DataFrame:
    return name_basics.filter(present("nconst").isNotNull()).select(
        "nconst",
        fill_truncate("primaryName", "", NAME_MAX_CHARS).alias("primaryName"),
    )


def build_inferred_members(name_basics: DataFrame, title_crew: DataFrame,
                           title_principals: DataFrame) -> DataFrame:
    """People credited somewhere but absent from the name feed, with a placeholder name."""
    known = named_people(name_basics).select("nconst")
    missing = anti_join(referenced_keys(title_crew, title_principals), known, "nconst")
    return missing.select("nconst", placeholder_name("nconst").alias("primaryName"))


def build_dim_person(name_basics: DataFrame, title_crew: DataFrame,
                     title_principals: DataFrame) -> DataFrame:
    return named_people(name_basics).unionByName(
        build_inferred_members(name_basics, title_crew, title_principals)
    )


def build_dim_episode(title_episode: DataFrame, dim_title: DataFrame) -> DataFrame:
    """Episodes that are known titles; an unknown parent is blanked, not dropped.

    One long-running series can be the parent of a large share of all episodes; no
    later step needs its rows together, so adaptive execution may split the lookup.
    """
    titles = dim_title.select("tconst")
    episodes = semi_join(title_episode, titles, "tconst").withColumnRenamed("tconst", "episodeTconst")
    parents = titles.select(F.col("tconst").alias("parentTconst"), F.lit(True).alias("_known"))
    return episodes.join(parents, "parentTconst", "left").select(
        "episodeTconst",
        F.when(F.col("_known"), F.col("parentTconst")).alias("parentTconst"),
        to_int("seasonNumber").alias("seasonNumber"),
        to_int("episodeNumber").alias("episodeNumber"),
    )


# ------------------------------------------------------------------- bridges

# Person keys of credits need no lookup against dim_person: dim_person holds every
# named person plus every other key that a crew list or principal credit names, so
# each credit's person is in it by construction. Skipping that join removes a
# shuffle keyed on the most skewed column of the largest feed.


def build_crew_credits(title_crew: DataFrame, dim_title: DataFrame) -> DataFrame:
    credits = crew_tokens(title_crew).filter(F.col("tconst").isNotNull()).distinct()
    return semi_join(credits, dim_title.select("tconst"), "tconst")


def build_principal_credits(title_principals: DataFrame, dim_title: DataFrame) -> DataFrame:
    credits = principal_rows(title_principals).distinct()
    return semi_join(credits, dim_title.select("tconst"), "tconst")


def build_bridge_title_person(crew_credits: DataFrame, principal_credits: DataFrame) -> DataFrame:
    return crew_credits.unionByName(principal_credits).distinct()


def principal_rows(title_principals: DataFrame) -> DataFrame:
    return title_principals.select(
        present("tconst").alias("tconst"),
        present("nconst").alias("nconst"),
        F.coalesce(present("category"), F.lit(UNKNOWN_CATEGORY)).alias("category"),
    ).dropna(subset=["tconst", "nconst"])


def build_bridge_from_feeds(title_crew: DataFrame, title_principals: DataFrame,
                            dim_title: DataFrame) -> DataFrame:
    """The credit bridge in one shuffle of the credits.

    Equal to the distinct union of crew and principal credits. Both sources are
    unioned, semi-joined to the known titles (which hash-partitions them by tconst)
    and then made distinct; tconst is part of the distinct key, so the distinct
    reuses that partitioning instead of shuffling the credits again. No title holds
    a large share of credits, so the tconst shuffle is even.
    """
    crew = crew_tokens(title_crew).filter(F.col("tconst").isNotNull())
    credits = crew.unionByName(principal_rows(title_principals))
    return semi_join(credits, dim_title.select("tconst"), "tconst").distinct()


# ---------------------------------------------------------------------- fact


def title_start_years(title_basics: DataFrame) -> DataFrame:
    return title_basics.select(
        present("tconst").alias("tconst"), to_int("startYear").alias("startYear")
    ).filter(F.col("tconst").isNotNull() & F.col("startYear").isNotNull())


def fact_from_ratings(ratings: DataFrame, title_basics: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Fact rows for already de-duplicated ratings (tconst, averageRating, numVotes)."""
    return fact_rows(ratings, title_start_years(title_basics), dim_time)


def fact_rows(ratings: DataFrame, start_years: DataFrame, dim_time: DataFrame) -> DataFrame:
    rated = ratings.join(start_years, "tconst")
    calendar = F.broadcast(dim_time.select("timeKey", F.col("year").alias("startYear")))
    return rated.join(calendar, "startYear", "left").select(
        "tconst", "timeKey", "startYear", "averageRating", "numVotes"
    )


# --------------------------------------------------------------------- build


class WarehouseBuild:
    """The eight tables as lazy DataFrames over the feeds, each built on first use.

    Offers the same attributes as :class:`Warehouse`, so reports run unchanged on a
    written warehouse or straight on the feeds.
    """

    def __init__(self, spark: SparkSession, feeds: Feeds, last_year: int = LAST_YEAR):
        self.spark = spark
        self.feeds = feeds
        self.last_year = last_year

    @cached_property
    def dim_time(self) -> DataFrame:
        return build_dim_time(self.spark, FIRST_YEAR, self.last_year)

    @cached_property
    def titles(self) -> DataFrame:
        """The parsed title feed, which five tables are made from."""
        return parse_titles(self.feeds.title_basics)

    def stage_titles(self, path: str) -> None:
        """Parse the title feed once: write the result and make the other tables from what was written."""
        schema = self.titles.schema
        self.titles.write.parquet(path)
        self.titles = self.spark.read.schema(schema).parquet(path)

    @cached_property
    def dim_title(self) -> DataFrame:
        return self.titles.filter("tconst is not null").select(*TITLE_COLUMNS)

    @cached_property
    def dim_genre(self) -> DataFrame:
        return dense_keys(self.titles.select(F.explode("genreNames").alias("genreName")), "genreName", "genreKey")

    @cached_property
    def dim_person(self) -> DataFrame:
        f = self.feeds
        return build_dim_person(f.name_basics, f.title_crew, f.title_principals)

    @cached_property
    def dim_episode(self) -> DataFrame:
        return build_dim_episode(self.feeds.title_episode, self.dim_title)

    @cached_property
    def bridge_title_genre(self) -> DataFrame:
        return self.title_genres.join(self.dim_genre, "genreName").select("tconst", "genreKey")

    def with_names(self, people: DataFrame) -> DataFrame:
        """``people`` (credited keys) with their dim_person names.

        A credited key is either in the name feed or gets a placeholder name, so the
        lookup needs only the name feed; the placeholder set is never computed.
        """
        people_keys = people.select("nconst").distinct()
        named = named_people(self.feeds.name_basics).join(people_keys, "nconst", "left_semi")
        return people.join(named, "nconst", "left").withColumn(
            "primaryName", F.coalesce(F.col("primaryName"), placeholder_name("nconst"))
        )

    def credits_in_category(self, category: str) -> DataFrame:
        """Credits whose category equals ``category`` ignoring case and accents."""
        return self.bridge_title_person.filter(text_eq("category", category))

    @cached_property
    def title_genres(self) -> DataFrame:
        """(tconst, genreName) pairs straight from the title feed.

        Equal to the genre bridge joined to the genre dimension, without numbering
        the genres first.
        """
        return self.titles.filter("tconst is not null").select("tconst", F.explode("genreNames").alias("genreName"))

    @cached_property
    def crew_credits(self) -> DataFrame:
        return build_crew_credits(self.feeds.title_crew, self.dim_title)

    @cached_property
    def principal_credits(self) -> DataFrame:
        return build_principal_credits(self.feeds.title_principals, self.dim_title)

    @cached_property
    def bridge_title_person(self) -> DataFrame:
        return build_bridge_from_feeds(self.feeds.title_crew, self.feeds.title_principals, self.dim_title)

    @cached_property
    def fact_title_performance(self) -> DataFrame:
        years = self.titles.filter("tconst is not null and startYear is not null").select("tconst", "startYear")
        return fact_rows(latest_ratings(parse_rating_lines(self.feeds.rating_lines)), years, self.dim_time)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(Warehouse)]


def build_warehouse(spark: SparkSession, feeds: Feeds, last_year: int = LAST_YEAR) -> WarehouseBuild:
    """All eight tables over the feeds, built lazily."""
    return WarehouseBuild(spark, feeds, last_year)

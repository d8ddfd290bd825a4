"""Feed layouts, warehouse schemas and the fixed value domains of the catalogue.

Values in this module define results: changing a label or a cut point changes
every report that uses it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Feed table names and the columns the warehouse reads from each, by header name.
FEED_COLUMNS: dict[str, list[str]] = {
    "title_basics": [
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
        "startYear", "endYear", "runtimeMinutes", "genres",
    ],
    "name_basics": [
        "nconst", "primaryName", "birthYear", "deathYear",
        "primaryProfession", "knownForTitles",
    ],
    "title_crew": ["tconst", "directors", "writers"],
    "title_principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
    "title_episode": ["tconst", "parentTconst", "seasonNumber", "episodeNumber"],
    "rating_lines": ["file_name", "line_no", "line"],
}

# Fields of one ratings feed line, in order.
RATING_FIELDS = ["tconst", "averageRating", "numVotes"]

# Strings that the load reads as a missing value: the feed's own "\N" plus the
# default NA strings of the pandas CSV reader. Matching is exact and case-sensitive.
NULL_TOKENS = [
    "\\N", "", "NA", "None", "null", "NULL", "N/A", "n/a", "nan", "NaN", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Calendar of the time dimension: first year and default last year.
FIRST_YEAR = 1874
LAST_YEAR = 2036

# Eras of film history: (first year of the era, label), ascending. Years before
# the second entry's start belong to the first era.
ERAS = [
    (None, "Silent Movie Era (Pre-1930s)"),
    (1930, "The Golden Age of Hollywood (1930-1969)"),
    (1970, "Blockbusters (1970-1989)"),
    (1990, "Digital Revolution (1990-2009)"),
    (2010, "Streaming (2010-Present)"),
]

# Rating bins: (upper bound exclusive, label); a rating at a bound belongs to the
# higher bin, and a null rating falls into the last bin.
RATING_BINS = [
    (2, "Very Low"),
    (4, "Low"),
    (6, "Mid"),
    (8, "High"),
    (None, "Very High"),
]
RATING_BIN_ORDER = [label for _, label in RATING_BINS]

# Job categories offered for person reports; the load labels a missing one "unknown".
JOB_CATEGORIES = [
    "actor", "actress", "archive_footage", "archive_sound", "casting_director",
    "cinematographer", "composer", "director", "editor", "producer",
    "production_designer", "self", "writer",
]
UNKNOWN_CATEGORY = "unknown"

# Title types shown as columns of the runtime pivot, in display order.
TITLE_TYPES = [
    "tvEpisode", "movie", "short", "video", "tvMovie", "tvSeries",
    "tvMiniSeries", "tvSpecial", "videoGame", "tvShort",
]

# Text limits of the warehouse columns.
TITLE_MAX_CHARS = 500
NAME_MAX_CHARS = 200

# Placeholder name for people credited but absent from the name feed.
PLACEHOLDER_PREFIX = "[Unknown - "
PLACEHOLDER_SUFFIX = "]"

RATING_TYPE = DecimalType(3, 1)

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_time": StructType([
        StructField("timeKey", IntegerType()),
        StructField("year", IntegerType()),
        StructField("decade", StringType()),
        StructField("era", StringType()),
    ]),
    "dim_title": StructType([
        StructField("tconst", StringType()),
        StructField("primaryTitle", StringType()),
        StructField("originalTitle", StringType()),
        StructField("titleType", StringType()),
        StructField("endYear", IntegerType()),
        StructField("runtimeMinutes", IntegerType()),
    ]),
    "dim_genre": StructType([
        StructField("genreKey", IntegerType()),
        StructField("genreName", StringType()),
    ]),
    "dim_person": StructType([
        StructField("nconst", StringType()),
        StructField("primaryName", StringType()),
    ]),
    "dim_episode": StructType([
        StructField("episodeTconst", StringType()),
        StructField("parentTconst", StringType()),
        StructField("seasonNumber", IntegerType()),
        StructField("episodeNumber", IntegerType()),
    ]),
    "bridge_title_genre": StructType([
        StructField("tconst", StringType()),
        StructField("genreKey", IntegerType()),
    ]),
    "bridge_title_person": StructType([
        StructField("tconst", StringType()),
        StructField("nconst", StringType()),
        StructField("category", StringType()),
    ]),
    "fact_title_performance": StructType([
        StructField("tconst", StringType()),
        StructField("timeKey", IntegerType()),
        StructField("startYear", IntegerType()),
        StructField("averageRating", RATING_TYPE),
        StructField("numVotes", IntegerType()),
    ]),
}

WAREHOUSE_TABLES = list(WAREHOUSE_SCHEMAS)

# Primary keys, unique and not-null columns of the warehouse.
PRIMARY_KEYS: dict[str, list[str]] = {
    "dim_time": ["timeKey"],
    "dim_title": ["tconst"],
    "dim_genre": ["genreKey"],
    "dim_person": ["nconst"],
    "dim_episode": ["episodeTconst"],
    "bridge_title_genre": ["tconst", "genreKey"],
    "bridge_title_person": ["tconst", "nconst", "category"],
    "fact_title_performance": ["tconst"],
}
UNIQUE_COLUMNS = [("dim_time", "year"), ("dim_genre", "genreName")]
NOT_NULL_COLUMNS = [("dim_time", "year"), ("dim_genre", "genreName")]

# Foreign keys: (table, column, referenced table, referenced column).
FOREIGN_KEYS = [
    ("dim_episode", "episodeTconst", "dim_title", "tconst"),
    ("dim_episode", "parentTconst", "dim_title", "tconst"),
    ("bridge_title_genre", "tconst", "dim_title", "tconst"),
    ("bridge_title_genre", "genreKey", "dim_genre", "genreKey"),
    ("bridge_title_person", "tconst", "dim_title", "tconst"),
    ("bridge_title_person", "nconst", "dim_person", "nconst"),
    ("fact_title_performance", "tconst", "dim_title", "tconst"),
    ("fact_title_performance", "timeKey", "dim_time", "timeKey"),
]

# Feed fields that hold numbers as text, checked by the bad-value profile.
NUMERIC_FEED_FIELDS = [
    ("title_basics", "isAdult"),
    ("title_basics", "startYear"),
    ("title_basics", "endYear"),
    ("title_basics", "runtimeMinutes"),
    ("name_basics", "birthYear"),
    ("name_basics", "deathYear"),
    ("title_principals", "ordering"),
    ("title_episode", "seasonNumber"),
    ("title_episode", "episodeNumber"),
    ("rating_lines", "averageRating"),
    ("rating_lines", "numVotes"),
]

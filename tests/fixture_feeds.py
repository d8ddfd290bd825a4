"""A tiny invented feed set with awkward rows, written as Parquet feed tables.

All rows are made up for the tests: quoted and null-token titles, a year before
the calendar, a list with a space after the comma, a crew list naming an unknown
person, orphan and unknown episodes, and ratings for an unknown title.
"""

from __future__ import annotations

import os

import pandas as pd

N = "\\N"

TITLE_BASICS = [
    ("tt01", "movie", '"Quoted" Film', N, "0", "1929", N, "90", "Action,Drama"),
    ("tt02", "movie", "NA", N, "0", "1930", N, "120", "Drama"),
    ("tt03", "short", "No Year", N, "0", N, N, "10", "Comedy"),
    ("tt04", "movie", "Too Early", N, "0", "1850", N, "60", "Drama"),
    ("tt05", "tvSeries", "Café Nights", N, "0", "2009", "2011", N, "Action, Drama"),
    ("tt06", "tvEpisode", "Pilot", N, "0", "2009", N, "40", N),
    ("tt07", "tvEpisode", "Finale", N, "0", "2010", N, "50", N),
    ("tt08", "tvEpisode", "Stray", N, "0", "2010", N, "30", N),
]
RATINGS = [
    "tconst\taverageRating\tnumVotes",
    "tt01\t8.0\t100",
    "tt02\t6.0\t300",
    "tt03\t5.0\t10",
    "tt04\t1.9\t20",
    "tt06\t7.0\t40",
    "tt07\t9.0\t60",
    "tt08\t4.0\t5",
    "tt99\t9.9\t1",
]
NAMES = [("nm01", "Ada Example", N, N, N, N), ("nm02", N, N, N, N, N)]
CREW = [("tt01", "nm01,nm03", "nm02"), ("tt02", "nm01", N), ("tt04", "nm01", N), ("tt99", "nm04", N)]
PRINCIPALS = [("tt01", "1", "nm01", "director", N, N), ("tt02", "1", "nm02", N, N, N),
              ("tt99", "1", "nm01", "actor", N, N)]
EPISODES = [("tt06", "tt05", "1", "1"), ("tt07", "tt05", N, N), ("tt08", "tt98", "1", "1"),
            ("tt97", "tt05", "1", "2")]

COLUMNS = {
    "title_basics": ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                     "startYear", "endYear", "runtimeMinutes", "genres"],
    "name_basics": ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
                    "knownForTitles"],
    "title_crew": ["tconst", "directors", "writers"],
    "title_principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
    "title_episode": ["tconst", "parentTconst", "seasonNumber", "episodeNumber"],
}


def write_feeds(folder: str, ratings: list[str] | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    tables = {"title_basics": TITLE_BASICS, "name_basics": NAMES, "title_crew": CREW,
              "title_principals": PRINCIPALS, "title_episode": EPISODES}
    for name, rows in tables.items():
        pd.DataFrame(rows, columns=COLUMNS[name]).to_parquet(f"{folder}/{name}.parquet", index=False)
    lines = ratings if ratings is not None else RATINGS
    pd.DataFrame({
        "file_name": ["title_ratings_000.tsv"] * len(lines),
        "line_no": list(range(1, len(lines) + 1)),
        "line": lines,
    }).to_parquet(f"{folder}/rating_lines.parquet", index=False)
    return folder

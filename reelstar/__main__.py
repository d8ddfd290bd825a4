"""Command line: refresh the warehouse or run a report on the published warehouse.

    python -m reelstar refresh --feeds DIR --warehouse DIR [--format parquet|tsv] [--trial-rows N]
    python -m reelstar report NAME --warehouse DIR --output DIR [--granularity year|decade|era]
                                   [--category director] [--genres Drama,Comedy]

Works the same under spark-submit; the session's configuration comes from there.
"""

from __future__ import annotations

import argparse
import json

from reelstar.operators.filters import ReportFilters
from reelstar.plans import refresh, reports
from reelstar.session import build_session, run_id
from reelstar.sources.feeds import read_feed_tables, read_tsv_feeds, rejected_tsv_lines
from reelstar.sources.sinks import write_json_lines

REPORTS = {
    "genre_rating_association": lambda wh, a, f: reports.genre_rating_association(wh, f, a.granularity),
    "genre_rating_chi_square": lambda wh, a, f: reports.genre_rating_chi_square(wh, f, a.granularity),
    "runtime_trends": lambda wh, a, f: reports.runtime_trends(wh, a.granularity or "decade", f),
    "person_performance": lambda wh, a, f: reports.person_performance(
        wh, a.category, f, group_by_time=bool(a.granularity), time_granularity=a.granularity or "year"),
    "genre_engagement": lambda wh, a, f: reports.genre_engagement(wh, f, a.granularity),
    "tv_engagement": lambda wh, a, f: reports.tv_engagement(wh, a.level, f),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelstar")
    sub = parser.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refresh", help="build, audit and publish the warehouse")
    r.add_argument("--feeds", required=True)
    r.add_argument("--warehouse", required=True)
    r.add_argument("--format", choices=["parquet", "tsv"], default="parquet")
    r.add_argument("--trial-rows", type=int, default=0)

    p = sub.add_parser("report", help="run a report on the published warehouse")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("--warehouse", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--granularity", choices=["year", "decade", "era"])
    p.add_argument("--category", default="director")
    p.add_argument("--level", choices=["series", "season", "episode"], default="series")
    p.add_argument("--genres", default="")

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "refresh":
        reader = read_tsv_feeds if args.format == "tsv" else read_feed_tables
        feeds = reader(spark, args.feeds)
        if args.format == "tsv":
            rejected_tsv_lines(spark, args.feeds).write.parquet(f"{args.warehouse.rstrip('/')}/rejected_lines/{run_id()}")
        if args.trial_rows:
            result = refresh.trial_refresh(spark, feeds, args.warehouse, args.trial_rows)
        else:
            result = refresh.refresh(spark, feeds, args.warehouse, stage=args.format == "tsv")
        print(json.dumps({"run": result.run, "tables": result.counts,
                          "rejected_lines": result.rejected_lines}))
        return
    wh = refresh.open_published(spark, args.warehouse)
    filters = ReportFilters(genres=tuple(g for g in args.genres.split(",") if g) or None)
    write_json_lines(REPORTS[args.name](wh, args, filters), args.output)


if __name__ == "__main__":
    main()

"""Command-line entry points for the jobs that write tables.

    python -m tagstream word-backfill   --tables DIR --output DIR [--track T] [--stop-list L]
    python -m tagstream normalize-posts --tables DIR --output DIR [--track T] [--stop-list L]
    python -m tagstream landed-ingest   (--tables DIR | --landing DIR) --output DIR --quarantine DIR
    python -m tagstream word-stream     --tables DIR --landing DIR --output DIR --checkpoint DIR
                                        [--stop-file FILE] [--trigger-seconds N] [--backfill] [--compat]

The Spark session comes from the usual spark-submit configuration; jobs that
checkpoint use the folder named by spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import posixpath

from pyspark.sql import SparkSession

from tagstream.plans import batch
from tagstream.plans.feed import Feed
from tagstream.sources import landed, tables
from tagstream.sources.stoplist import DEFAULT_LIST
from tagstream.sources.terms import DEFAULT_TRACK
from tagstream.streaming.word_stream import WordStreamPaths, start_word_stream


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagstream")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name in ("word-backfill", "normalize-posts"):
        job = jobs.add_parser(name)
        job.add_argument("--tables", required=True)
        job.add_argument("--output", required=True)
        job.add_argument("--track", default=DEFAULT_TRACK)
        job.add_argument("--stop-list", default=DEFAULT_LIST)
    ingest = jobs.add_parser("landed-ingest")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder with the landed_lines table")
    source.add_argument("--landing", help="folder of landed JSON-lines files")
    ingest.add_argument("--output", required=True)
    ingest.add_argument("--quarantine", required=True)
    stream = jobs.add_parser("word-stream")
    stream.add_argument("--tables", required=True, help="folder with tracked_terms and stop_words")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--output", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--track", default=DEFAULT_TRACK)
    stream.add_argument("--stop-list", default=DEFAULT_LIST)
    stream.add_argument("--stop-file", default=None, help="a stop-list text file instead of a listed table")
    stream.add_argument("--trigger-seconds", type=int, default=30)
    stream.add_argument("--backfill", action="store_true")
    stream.add_argument("--compat", action="store_true")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tagstream-{args.job}").getOrCreate()
    if args.job == "word-backfill":
        batch.write_word_backfill(spark, args.tables, args.output, args.track, args.stop_list)
    elif args.job == "normalize-posts":
        batch.write_normalized_posts(spark, args.tables, args.output, args.track, args.stop_list)
    elif args.job == "landed-ingest":
        if args.landing:
            lines = landed.read_landed_files(spark, args.landing)
        else:
            lines = tables.landed_lines(spark, args.tables)
        batch.write_landed_posts(lines, args.output, args.quarantine)
    elif args.job == "word-stream":
        feed = Feed(spark, args.tables, track=args.track, stop_list=args.stop_list, stop_file=args.stop_file)
        paths = WordStreamPaths(
            landing=args.landing,
            records=posixpath.join(args.output, "records"),
            words=posixpath.join(args.output, "words"),
            quarantine=posixpath.join(args.output, "quarantine"),
            checkpoint=args.checkpoint,
        )
        query = start_word_stream(spark, paths, feed.terms, feed.stops, trigger_seconds=args.trigger_seconds,
                                  backfill=args.backfill, compat=args.compat)
        query.awaitTermination()


if __name__ == "__main__":
    main()

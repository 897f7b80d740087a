"""Command-line jobs: ``python -m learnlens <job> ...``.

Each job reads its inputs from the given locations (local paths, HDFS or
``s3a://`` URIs) and writes its result as a table; run it under
``spark-submit`` to use a cluster.
"""

from __future__ import annotations

import argparse
import json

from learnlens.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="learnlens")
    sub = parser.add_subparsers(dest="job", required=True)

    rank = sub.add_parser("course-ranking", help="rank courses by engagement from CSV exports")
    rank.add_argument("--views", required=True)
    rank.add_argument("--chapters", required=True)
    rank.add_argument("--titles", required=True)
    rank.add_argument("--output", required=True)
    rank.add_argument("--header", action="store_true", help="the CSV files have a header row")

    ingest = sub.add_parser("view-ingest", help="type raw views and quarantine unusable rows")
    ingest.add_argument("--tables", required=True, help="folder of Parquet tables")
    ingest.add_argument("--output", required=True)
    ingest.add_argument("--quarantine", required=True)

    words = sub.add_parser("keywords", help="top words of subtitle text")
    words.add_argument("--text", required=True)
    words.add_argument("--stop-words", required=True)
    words.add_argument("--output", required=True)
    words.add_argument("--top", type=int, default=50, help="0 writes every count")
    words.add_argument("--stop-words-format", choices=["text", "parquet"], default="parquet")

    stops = sub.add_parser("derive-stop-words", help="words present in every course's subtitles")
    stops.add_argument("--tables", required=True)
    stops.add_argument("--output", required=True)
    stops.add_argument("--format", choices=["parquet", "text"], default="parquet")

    marks = sub.add_parser("exam-pass-marks", help="mark exam results read from a CSV with a header")
    marks.add_argument("--input", required=True)
    marks.add_argument("--output", required=True)

    report = sub.add_parser("log-report", help="log lines per level and month or year, from CSV")
    report.add_argument("--input", required=True)
    report.add_argument("--output", required=True)
    report.add_argument("--period", choices=["month", "year"], default="month")

    trials = sub.add_parser("trial-report", help="print conversion tree rules and country index")
    trials.add_argument("--tables", required=True)

    scores = sub.add_parser("inactivity-scores", help="chance of each subscriber watching nothing next month")
    scores.add_argument("--tables", required=True)
    scores.add_argument("--output", required=True)

    publish = sub.add_parser("publish-views", help="send chapter views to a message topic")
    publish.add_argument("--tables", required=True)
    publish.add_argument("--servers", required=True)
    publish.add_argument("--topic", required=True)

    land = sub.add_parser("land-views", help="append the records of a message topic to a table")
    land.add_argument("--servers", required=True)
    land.add_argument("--topic", required=True)
    land.add_argument("--output", required=True)
    land.add_argument("--checkpoint", required=True)
    land.add_argument("--once", action="store_true", help="stop at the end of what is there now")

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"learnlens-{args.job}")

    if args.job == "course-ranking":
        from learnlens.plans.engagement import run_course_ranking_job
        n = run_course_ranking_job(spark, args.views, args.chapters, args.titles, args.output,
                                   header=args.header)
        print(json.dumps({"courses": n}))
    elif args.job == "view-ingest":
        from learnlens.plans.catalog import run_view_ingest_job
        from learnlens.sources.tables import load_table
        counts = run_view_ingest_job(load_table(spark, args.tables, "chapter_views"),
                                     load_table(spark, args.tables, "chapters"),
                                     args.output, args.quarantine)
        print(json.dumps(counts))
    elif args.job == "keywords":
        from learnlens.plans.keywords import run_keyword_job
        run_keyword_job(spark, args.text, args.stop_words, args.output, args.top or None,
                        args.stop_words_format)
    elif args.job == "derive-stop-words":
        from learnlens.plans.keywords import stop_word_derivation, write_stop_words
        write_stop_words(stop_word_derivation(spark, args.tables), args.output, args.format)
    elif args.job == "exam-pass-marks":
        from learnlens.plans.exams import pass_marks
        from learnlens.sources.files import read_csv_header
        pass_marks(read_csv_header(spark, args.input)).write.mode("errorifexists").parquet(
            args.output)
    elif args.job == "log-report":
        from learnlens.plans.logs import period_report, read_log_csv
        period_report(read_log_csv(spark, args.input), args.period).write.mode(
            "errorifexists").parquet(args.output)
    elif args.job == "trial-report":
        from learnlens.plans.trials import model_frame, print_conversion_report
        from learnlens.sources.tables import load_table
        print_conversion_report(model_frame(load_table(spark, args.tables, "free_trials")))
    elif args.job == "inactivity-scores":
        from learnlens.plans.subscribers import subscriber_inactivity_scores
        subscriber_inactivity_scores(spark, args.tables).write.mode("errorifexists").parquet(args.output)
    elif args.job == "publish-views":
        from learnlens.plans.catalog import publish_records, view_event_publish
        publish_records(view_event_publish(spark, args.tables), args.servers, args.topic)
    elif args.job == "land-views":
        from learnlens.plans.streams import start_topic_landing
        from learnlens.streaming.jobs import REPLAY, finish
        finish(start_topic_landing(spark, args.servers, args.topic, args.output, args.checkpoint,
                                   REPLAY if args.once else None))


if __name__ == "__main__":
    main()

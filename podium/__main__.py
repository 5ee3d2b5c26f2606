"""Command line: run the lake, the statistics stream or a named query.

    python -m podium lake --bio BIO.csv --results RESULTS.csv --lake ROOT
    python -m podium stream --bootstrap HOST:9092 --checkpoint DIR --jdbc-url URL \\
        --bio-jdbc-table athlete_bio [--jdbc-user U --jdbc-password P]
    python -m podium replay --table RESULTS.parquet --bootstrap HOST:9092 --marker DIR
    python -m podium report topic --bootstrap HOST:9092
    python -m podium query NAME --data-dir DIR [--output PATH] [--show N]
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("podium")
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def _run_lake(spark: SparkSession, args) -> int:
    from podium.plans.lake import Lake, LakeStepError, lake_pipeline
    from podium.plans.quality import layer_counts_of

    lake = Lake(args.lake)
    try:
        gold = lake_pipeline(spark, {"athlete_bio": args.bio, "athlete_event_results": args.results}, lake,
                             multi_line=args.multi_line)
    except LakeStepError as exc:
        logging.error("%s", exc)
        return 1
    layer_counts_of(spark, lake).show(truncate=False)
    gold.show(args.show, truncate=False)
    return 0


def _run_stream(spark: SparkSession, args) -> int:
    from podium.sources.jdbc import JdbcTable
    from podium.sources.tables import TableRef, read_table
    from podium.sources.topics import TopicRef
    from podium.streaming import StreamSinks, snapshot_partials, start_stats_stream

    props = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password)) if v}
    if args.bio_jdbc_table and args.jdbc_url:
        bio = read_table(spark, TableRef(jdbc=JdbcTable(args.jdbc_url, args.bio_jdbc_table, props)))
    elif args.bio_parquet:
        bio = spark.read.parquet(args.bio_parquet)
    else:
        logging.error("name the dimension with --bio-parquet, or --bio-jdbc-table and --jdbc-url")
        return 2
    try:
        if args.bootstrap:
            facts = TopicRef(args.fact_topic, bootstrap_servers=args.bootstrap)
            out = TopicRef(args.stats_topic, bootstrap_servers=args.bootstrap)
        else:
            facts = TopicRef(args.fact_topic, path=args.fact_path, file_pattern=args.fact_pattern)
            out = TopicRef(args.stats_topic, path=args.stats_path)
        if args.jdbc_url:
            table = TableRef(jdbc=JdbcTable(args.jdbc_url, args.stats_table, props))
        else:
            table = TableRef(path=args.table_path)
    except ValueError as exc:
        logging.error("%s: give --bootstrap or the topic folders, and --jdbc-url or --table-path", exc)
        return 2
    if args.rocksdb_state:
        # The command owns its session: keep the per-group state in RocksDB,
        # off the JVM heap, with incremental checkpoints.
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    partials = snapshot_partials(spark, bio, f"{args.checkpoint.rstrip('/')}-dimension")
    query = start_stats_stream(
        spark, facts, partials, StreamSinks(out, table), args.checkpoint,
        available_now=args.available_now, interval=args.interval, state_partitions=args.state_partitions,
        max_per_trigger=args.max_per_trigger,
    )
    query.awaitTermination()
    return 0


def _run_replay(spark: SparkSession, args) -> int:
    from podium.sources.topics import TopicRef
    from podium.streaming.replay import UnfinishedPublish, publish_once

    try:
        topic = TopicRef(args.topic, bootstrap_servers=args.bootstrap, path=args.topic_path)
    except ValueError as exc:
        logging.error("%s: give --bootstrap or --topic-path", exc)
        return 2
    try:
        publish_once(spark, spark.read.parquet(args.table), topic, args.key, args.marker)
    except UnfinishedPublish as exc:
        logging.error("%s", exc)
        return 1
    return 0


def _run_report(spark: SparkSession, args) -> int:
    from podium.plans.reports import database_report_of, topic_report_of
    from podium.sources.jdbc import JdbcTable
    from podium.sources.tables import TableRef
    from podium.sources.topics import TopicRef

    props = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password)) if v}
    try:
        if args.source == "table":
            jdbc = JdbcTable(args.jdbc_url, args.name or "enriched_athlete_stats", props) if args.jdbc_url else None
            report = database_report_of(spark, TableRef(jdbc=jdbc, path=args.path))
        else:
            topic = TopicRef(args.name or "enriched_athlete_data", bootstrap_servers=args.bootstrap, path=args.path)
            report = topic_report_of(spark, topic)
    except ValueError as exc:
        logging.error("%s: give --path, or --jdbc-url for a table and --bootstrap for a topic", exc)
        return 2
    report.show(args.show, truncate=False)
    return 0


def _run_query(spark: SparkSession, args) -> int:
    from podium.catalog import QUERIES

    if args.name not in QUERIES:
        logging.error("unknown query %s; known: %s", args.name, ", ".join(sorted(QUERIES)))
        return 2
    df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        # Never replaces existing data: the write fails if the path exists.
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="podium", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", help="Spark master; the launcher's when omitted")
    sub = parser.add_subparsers(dest="command", required=True)

    lake = sub.add_parser("lake", help="landed CSV files to bronze, silver and gold")
    lake.add_argument("--bio", required=True, help="athlete bio CSV file or folder")
    lake.add_argument("--results", required=True, help="athlete event results CSV file or folder")
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument("--multi-line", action="store_true", help="values in the CSV files may hold line breaks")
    lake.add_argument("--show", type=int, default=20)

    stream = sub.add_parser("stream", help="running statistics from the fact topic")
    stream.add_argument("--checkpoint", required=True, help="shared checkpoint folder of this stream")
    stream.add_argument("--bio-parquet", help="athlete bio table as Parquet")
    stream.add_argument("--bio-jdbc-table", help="athlete bio table in the --jdbc-url database")
    stream.add_argument("--bootstrap", help="Kafka bootstrap servers; file topics when omitted")
    stream.add_argument("--fact-topic", default="athlete_event_results")
    stream.add_argument("--stats-topic", default="enriched_athlete_data")
    stream.add_argument("--fact-path", help="folder of the fact topic's files")
    stream.add_argument("--fact-pattern", help="file name pattern of the fact topic's files in --fact-path")
    stream.add_argument("--stats-path", help="folder of the result topic's files")
    stream.add_argument("--jdbc-url", help="database of the result table; a Parquet folder when omitted")
    stream.add_argument("--jdbc-user")
    stream.add_argument("--jdbc-password")
    stream.add_argument("--stats-table", default="enriched_athlete_stats")
    stream.add_argument("--table-path", help="Parquet folder of the result table")
    stream.add_argument("--interval", default="30 seconds")
    stream.add_argument("--available-now", action="store_true", help="process what is available, then stop")
    stream.add_argument("--max-per-trigger", type=int, help="most Kafka records, or files of a file topic, in one trigger")
    stream.add_argument("--state-partitions", type=int, help="partitions of the per-group state")
    stream.add_argument("--rocksdb-state", action="store_true", help="keep the state in RocksDB, off the heap")

    replay = sub.add_parser("replay", help="publish a table into a topic, once")
    replay.add_argument("--table", required=True, help="the table as Parquet")
    replay.add_argument("--key", default="athlete_id", help="column that keys the messages")
    replay.add_argument("--topic", default="athlete_event_results")
    replay.add_argument("--bootstrap", help="Kafka bootstrap servers")
    replay.add_argument("--topic-path", help="folder of a file topic")
    replay.add_argument("--marker", required=True, help="new folder that records the publish; once there, nothing is published")

    report = sub.add_parser("report", help="counts over the result table or the result topic")
    report.add_argument("source", choices=["table", "topic"])
    report.add_argument("--name", help="name of the database table or topic")
    report.add_argument("--path", help="folder of the table's or topic's files")
    report.add_argument("--jdbc-url")
    report.add_argument("--jdbc-user")
    report.add_argument("--jdbc-password")
    report.add_argument("--bootstrap", help="Kafka bootstrap servers")
    report.add_argument("--show", type=int, default=60)

    query = sub.add_parser("query", help="run a named query over a data folder")
    query.add_argument("name")
    query.add_argument("--data-dir", required=True, help="folder holding the tables as <name>.parquet")
    query.add_argument("--output", help="write the result here as Parquet (a new path) instead of showing it")
    query.add_argument("--show", type=int, default=20)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = _session(args.master)
    runner = {
        "lake": _run_lake, "stream": _run_stream, "replay": _run_replay, "report": _run_report, "query": _run_query
    }[args.command]
    return runner(spark, args)


if __name__ == "__main__":
    sys.exit(main())

"""Command-line entry points for scheduled runs (``spark-submit`` or ``python -m telemetry_engine``).

Subcommands:

* ``refine BRONZE ATHLETES SILVER DEAD_LETTERS QUARANTINE`` - the refine job;
  prints the raw, dead-letter and quarantine counts.
* ``gold SILVER OUT`` - writes the Gold leaderboard of a Silver table as Parquet.
* ``health SILVER`` - prints the one-row health snapshot.
* ``land-topic TOPIC BRONZE CHECKPOINT`` - lands an event topic continuously
  (``--option key=value`` passes broker settings, ``--max-records`` caps
  lines per file, ``--once`` lands what is available and stops).
"""

from __future__ import annotations

import argparse
import json

from telemetry_engine.session import build_session


def _options(pairs: list[str]) -> dict[str, str]:
    return dict(p.split("=", 1) for p in pairs)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="telemetry_engine")
    sub = parser.add_subparsers(dest="command", required=True)

    refine = sub.add_parser("refine")
    for name in ("bronze", "athletes", "silver", "dead_letters", "quarantine"):
        refine.add_argument(name)
    refine.add_argument("--overwrite-rejects", action="store_true")
    refine.add_argument("--drop-outliers", action="store_true")
    refine.add_argument("--partition-by-date", action="store_true")

    gold = sub.add_parser("gold")
    gold.add_argument("silver")
    gold.add_argument("out")

    health = sub.add_parser("health")
    health.add_argument("silver")
    health.add_argument("--as-of")

    land = sub.add_parser("land-topic")
    land.add_argument("topic")
    land.add_argument("bronze")
    land.add_argument("checkpoint")
    land.add_argument("--option", action="append", default=[])
    land.add_argument("--max-records", type=int)
    land.add_argument("--once", action="store_true")

    args = parser.parse_args(argv)
    spark = build_session()

    if args.command == "refine":
        from telemetry_engine.plans.refine import run_refine
        from telemetry_engine.plans.storage import add_event_date
        from telemetry_engine.sources import read_bronze, read_dimension

        result = run_refine(
            spark, read_bronze(spark, args.bronze), read_dimension(spark, args.athletes),
            args.silver, args.dead_letters, args.quarantine,
            reject_mode="overwrite" if args.overwrite_rejects else "append",
            outliers="drop" if args.drop_outliers else "cap",
            silver_partition_by=["event_date"] if args.partition_by_date else None,
            silver_transform=add_event_date if args.partition_by_date else None,
        )
        print(json.dumps({"raw": result.raw, "dead_letters": result.dead_letters, "quarantined": result.quarantined}))
    elif args.command == "gold":
        from telemetry_engine.operators.gold import fatigue_leaderboard
        from telemetry_engine.sources import read_silver

        fatigue_leaderboard(read_silver(spark, args.silver)).write.mode("overwrite").parquet(args.out)
    elif args.command == "health":
        from telemetry_engine.operators.monitoring import ops_snapshot
        from telemetry_engine.sources import read_silver

        row = ops_snapshot(read_silver(spark, args.silver), args.as_of).first()
        print(json.dumps(row.asDict()))
    elif args.command == "land-topic":
        from telemetry_engine.sources.topic import read_topic
        from telemetry_engine.streaming.ingest import ingest_topic, run_until_landed

        def start():
            messages = read_topic(spark, args.topic, _options(args.option))
            trigger = {"availableNow": True} if args.once else {"processingTime": "1 second"}
            return ingest_topic(messages, args.bronze, args.checkpoint, args.max_records, trigger)

        run_until_landed(start(), restart=start, max_restarts=100, pause_seconds=1.0)

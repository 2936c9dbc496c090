"""Start a job by name.

``python -m streamtally.plans <job> <tables_dir>`` runs a job once over a folder of tables
and prints rows of its result.  With ``--work-dir`` and ``--topic`` a streaming job keeps its
store and checkpoint in the work folder, and the next start resumes from them.
"""

from __future__ import annotations

import argparse

from streamtally.plans.jobs import JOBS, METRIC_JOBS, start_job
from streamtally.session import get_session
from streamtally.sources.tables import read_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m streamtally.plans", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding the topic and dimension tables")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--work-dir", help="shared folder for store and checkpoint of a streaming job")
    parser.add_argument("--topic", help="topic to read: a folder of files, or the name of a Kafka topic")
    parser.add_argument("--format", default="parquet", choices=("parquet", "kafka"))
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="option of the topic's reader")
    parser.add_argument("--every", help="interval between batches, such as '10 seconds'; without it, stop when drained")
    parser.add_argument("--publish", action="append", default=[], metavar="KEY=VALUE",
                        help="option of the Kafka topic that enriched messages are sent to, such as topic=enriched")
    args = parser.parse_args(argv)
    if bool(args.work_dir) != bool(args.topic):
        parser.error("--work-dir and --topic go together")
    spark = get_session(f"streamtally-{args.job}")
    if args.work_dir:
        if args.job not in ("enrich_access_log", "live_host_load", *METRIC_JOBS):
            parser.error(f"{args.job} is not a streaming job that can resume")
        countries = read_table(spark, args.tables_dir, "country_centroids") if args.job == "enrich_access_log" else None
        start_job(spark, args.job, args.topic, args.work_dir, countries, args.format,
                  dict(x.split("=", 1) for x in args.option), args.every,
                  publish=dict(x.split("=", 1) for x in args.publish) or None)
        return
    JOBS[args.job](spark, args.tables_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()

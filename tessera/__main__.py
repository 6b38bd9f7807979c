"""Run a job from the command line.

    python -m tessera busiest-clients-strict --input access_lines.parquet --output out/
    python -m tessera busiest-clients-ranked --input access_lines.parquet --output out/
    python -m tessera link-graph-build --input wiki_lines.parquet --output graph/
    python -m tessera link-rank-report --data-dir tables/ --output report/
    python -m tessera rank-state-report --data-dir tables/ --output report/
    python -m tessera range-jobs-folded --data-dir tables/ --output ranges/

Output folders must not exist yet. Pass Spark settings (master, checkpoint
folder) the usual way, through spark-submit or spark-defaults.
"""

from __future__ import annotations

import argparse

from tessera.plans import access_log, graph, ranges
from tessera.session import get_session

JOBS = {
    "busiest-clients-strict": lambda s, a: access_log.busiest_clients_strict_job(s, a.input, a.output),
    "busiest-clients-ranked": lambda s, a: access_log.busiest_clients_ranked_job(s, a.input, a.output),
    "link-graph-build": lambda s, a: graph.link_graph_build_job(s, a.input, a.output),
    "link-rank-report": lambda s, a: graph.link_rank_report_job(s, a.data_dir, a.output),
    "rank-state-report": lambda s, a: graph.rank_state_report_job(s, a.data_dir, a.output),
    "range-jobs-folded": lambda s, a: ranges.range_jobs_folded_job(s, a.data_dir, a.output),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", help="input table (Parquet file or folder)")
    parser.add_argument("--data-dir", help="folder holding the named input tables")
    parser.add_argument("--output", required=True, help="new output folder")
    args = parser.parse_args(argv)
    spark = get_session(app_name=f"tessera {args.job}")
    try:
        result = JOBS[args.job](spark, args)
        print(f"{args.job}: {result.count()} rows, written below {args.output}")
    finally:
        spark.stop()


if __name__ == "__main__":
    main()

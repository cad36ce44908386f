"""Command line: run one of the batch jobs on a Spark session.

    python -m tablewright window-reports --orders /data/shop_orders.parquet --out /out/windows
    spark-submit --py-files tablewright.zip tablewright/__main__.py log-reports \
        --logs /data/server_logs.parquet --out /out/logs

Each command builds its outputs with the library's entry points and writes
them under ``--out``. The session comes from the environment (``spark-submit``
settings or a local default).
"""

from __future__ import annotations

import argparse
import json
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tablewright", description=__doc__.splitlines()[0])
    p.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs (off by default)")
    p.add_argument("--input-gb", type=float, default=None,
                   help="size shuffle partitions, scan splits and AQE for this much input on the session's executors")
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("log-reports", help="nine request-log reports as CSV folders")
    c.add_argument("--logs", required=True)
    c.add_argument("--out", required=True)

    c = sub.add_parser("late-rows", help="split the request log into late and on-time rows")
    c.add_argument("--logs", required=True)
    c.add_argument("--quarantine", required=True)
    c.add_argument("--reporting", required=True)

    c = sub.add_parser("window-reports", help="eight shop-order window reports as CSV folders")
    c.add_argument("--orders", required=True)
    c.add_argument("--out", required=True)

    c = sub.add_parser("join-reports", help="eight HR join reports as CSV folders")
    c.add_argument("--tables", required=True, help="folder with employees, departments and salaries Parquet")
    c.add_argument("--out", required=True)

    c = sub.add_parser("ecommerce-etl", help="profile, clean and summarise order lines")
    c.add_argument("--orders", required=True)
    c.add_argument("--out", required=True)

    c = sub.add_parser("bank-split", help="client, campaign and economics tables as CSV")
    c.add_argument("--campaign", required=True)
    c.add_argument("--out", required=True)

    c = sub.add_parser("catalogue-clean", help="clean the audiobook catalogue into one CSV folder")
    c.add_argument("--catalogue", required=True)
    c.add_argument("--out", required=True)

    c = sub.add_parser("retail", help="clean weekly sales from a catalog table and Parquet extras")
    c.add_argument("--sales-table", required=True)
    c.add_argument("--extra", required=True)
    c.add_argument("--out", required=True)

    c = sub.add_parser("energy", help="electricity sales and capability, written by file suffix")
    c.add_argument("--sales", required=True)
    c.add_argument("--capability", required=True)
    c.add_argument("--sales-out", required=True)
    c.add_argument("--capability-out", required=True)
    return p


def _memory_gb(text: str) -> float:
    """GiB in a Spark memory setting such as ``4g``, ``4096m`` or ``8gb``."""
    match = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([kmgt]?)b?\s*", text.lower())
    if not match:
        return 4.0
    scale = {"k": 1 / 1024**2, "m": 1 / 1024, "g": 1.0, "t": 1024.0, "": 1 / 1024**3}[match.group(2)]
    return float(match.group(1)) * scale


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = (SparkSession.builder.appName(f"tablewright-{args.command}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    from tablewright.jobs import audiobooks, bank, ecommerce, energy, hr, logs, retail, sales

    if args.input_gb:
        from tablewright.plans.settings import apply_settings, cluster_settings

        conf = spark.sparkContext.getConf()
        apply_settings(spark, cluster_settings(
            int(args.input_gb * 1024**3), int(conf.get("spark.executor.instances", "1")),
            int(conf.get("spark.executor.cores", str(spark.sparkContext.defaultParallelism))),
            _memory_gb(conf.get("spark.executor.memory", "4g"))))

    if args.command == "log-reports":
        result = logs.run_log_reports(spark, args.logs, args.out)
    elif args.command == "late-rows":
        logs.quarantine_late_rows(spark, args.logs, args.quarantine, args.reporting)
        result = {"quarantine": args.quarantine, "reporting": args.reporting}
    elif args.command == "window-reports":
        result = sales.run_window_reports(spark, args.orders, args.out)
    elif args.command == "join-reports":
        result = hr.run_join_reports(spark, args.tables, args.out)
    elif args.command == "ecommerce-etl":
        result = {k: [r.asDict() for r in v.collect()] for k, v in
                  ecommerce.run_etl(spark, args.orders, args.out).items() if k in ("footprint", "audit")}
    elif args.command == "bank-split":
        result = [r.asDict() for r in bank.run_split(spark, args.campaign, args.out).collect()]
    elif args.command == "catalogue-clean":
        result = {k: [r.asDict() for r in v.collect()] for k, v in
                  audiobooks.run_cleaning(spark, args.catalogue, args.out).items()}
    elif args.command == "retail":
        result = [r.asDict() for r in retail.run_retail(spark, args.sales_table, args.extra, args.out).collect()]
    else:
        energy.run_energy(spark, args.sales, args.capability, args.sales_out, args.capability_out)
        result = {"sales": args.sales_out, "capability": args.capability_out}
    print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()

"""Command line: run one job over exported tables, or load files and question what was loaded.

    python -m tillroll list
    python -m tillroll run revenue_per_user /data/shop --show 20
    python -m tillroll run monthly_sales /data/shop --out /data/reports/monthly --format csv

    python -m tillroll generate /data/csv --users 200 --products 80 --orders 600
    python -m tillroll load /data/csv /data/warehouse
    python -m tillroll analyze /data/warehouse
    python -m tillroll sql /data/warehouse questions/top_towns.sql questions/refunds.sql

``--master`` picks the Spark master (default: the one spark-submit or the
environment gives). Results are shown, or written as Parquet or CSV to a
folder that must not exist yet. SQL files see the loaded tables as shop_users,
shop_products, shop_orders, shop_order_items and shop_payments.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")

    def command(name: str, text: str) -> argparse.ArgumentParser:
        added = sub.add_parser(name, help=text)
        added.add_argument("--master", help="Spark master, for example local[8]")
        return added

    run = command("run", "run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("source_dir", help="folder holding shop_users.parquet, shop_orders.parquet, ...")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--out", help="folder to write the result to")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    generate = command("generate", "generate a data set as CSV folders")
    generate.add_argument("csv_dir", help="new folder for users, products, orders, order_items and payments")
    for name, size in (("users", 200), ("products", 80), ("orders", 600), ("seed", 42)):
        generate.add_argument(f"--{name}", type=int, default=size)

    load = command("load", "load CSV folders under all constraints")
    load.add_argument("csv_dir", help="folder as generate writes it")
    load.add_argument("warehouse", help="folder of the loaded tables; earlier loads stay until this one succeeds")

    command("analyze", "run the headline queries over loaded tables").add_argument("warehouse")
    sql = command("sql", "run SQL files over loaded tables, in the given order")
    sql.add_argument("warehouse")
    sql.add_argument("files", nargs="+")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    from tillroll.operators.generate import generate_dataset
    from tillroll.plans import analytics_run, workflow
    from tillroll.session import build_session, checkpoint_root
    from tillroll.sources.csv_files import write_csv
    from tillroll.sources.tables import Warehouse

    spark = build_session(args.master)
    checkpoint_root(spark)
    if args.command == "generate":
        generate_dataset(spark, args.csv_dir, args.users, args.products, args.orders, min(5, args.products), args.seed)
    elif args.command == "load":
        workflow.load_csv_dataset(spark, args.csv_dir, args.warehouse).show(truncate=False)
    elif args.command == "analyze":
        workflow.analyze_warehouse(spark, args.warehouse).orderBy("query_order", "position").show(1000, truncate=False)
    elif args.command == "sql":
        statements = analytics_run.read_statements(spark, {path: path for path in args.files})
        for path, result in analytics_run.run_sql_batch(spark, Warehouse(spark, args.warehouse).read_all(), statements).items():
            print(path)
            result.show(1000, truncate=False)
    else:
        result = getattr(jobs, args.job)(spark, args.source_dir)
        if args.out and args.format == "csv":
            write_csv(result, args.out)
        elif args.out:
            result.write.parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

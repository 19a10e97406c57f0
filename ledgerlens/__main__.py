"""Run one whole reconciliation from the command line (works under spark-submit too).

    python -m ledgerlens (--folder s3://warehouse/recon | --csv-folder s3://downloads) --output s3://reports/recon \
        [--run-id 20260701_020000] [--threshold 2.00] [--channel feishu|dingtalk] [--webhook URL]

Prints the run's manifest: one line per written output with its row count.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import jobs, output
from ledgerlens.sources.csv import read_csv_folder


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="ledgerlens", description="Reconcile marketplace orders with the payment ledger.")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="folder holding the export and ledger tables")
    source.add_argument("--csv-folder", help="folder holding the CSV downloads of the marketplaces and the ledger")
    p.add_argument("--output", required=True, help="output root; runs are written under it by run id")
    p.add_argument("--run-id", default=None, help="run id, default the start time as YYYYMMDD_HHMMSS")
    p.add_argument("--threshold", default=None, help="review threshold, default 2.00")
    p.add_argument("--channel", default="feishu", help="chat channel of the alert payload")
    p.add_argument("--webhook", default=None, help="webhook URL; without it the alert is only recorded")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("ledgerlens").getOrCreate()
    run_id = a.run_id or output.new_run_id()
    options = dict(run_id=run_id, output_root=a.output, threshold=a.threshold, channel=a.channel, webhook_url=a.webhook)
    if a.csv_folder:
        jobs.reconcile_csv(spark, read_csv_folder(spark, a.csv_folder), **options)
    else:
        jobs.reconcile_run(spark, a.folder, **options)
    manifest = output.read_manifest(spark, a.output)
    for r in manifest.where(F.col("run_id") == run_id).orderBy("output").collect():
        print(f"{r.run_id}\t{r.output}\t{r.rows}")


if __name__ == "__main__":
    main()

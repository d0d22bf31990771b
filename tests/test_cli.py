"""The command line runs a load with catalog registration and a report."""

import os

from lakeforge import cli
from test_landing import landing


def test_ingest_with_catalog_and_report(spark, scratch, sf0001):
    folder = landing(os.path.join(scratch, "landing"))
    table = os.path.join(scratch, "bronze")
    cli.main(["ingest", "--landing", folder, "--table", table,
              "--sample", os.path.join(folder, "emp_norte_000.txt.gz"), "--catalog", "lf_cli_bronze"])
    counts = {r.uf: r.rows for r in spark.table("lf_cli_bronze").groupBy("uf").count()
              .withColumnRenamed("count", "rows").collect()}
    assert counts == {35: 1, 11: 1, None: 2}
    spark.sql("DROP TABLE lf_cli_bronze")
    cli.main(["ingest", "--landing", folder, "--table", table + "_evolving", "--evolving",
              "--sample", os.path.join(folder, "emp_norte_000.txt.gz"), "--catalog", "lf_cli_evolving"])
    assert spark.table("lf_cli_evolving").count() == 4
    spark.sql("DROP TABLE lf_cli_evolving")
    out = os.path.join(scratch, "report")
    cli.main(["report", "termination_reason_counts", "--tables", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0

"""The command line runs a job end to end on the current session."""

from __future__ import annotations

import json
import os

from tablewright.__main__ import main


def test_log_reports_command(spark, sf0001, scratch, capsys):
    main(["log-reports", "--logs", f"{sf0001}/server_logs.parquet", "--out", scratch])
    written = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert len(written) == 9 and all(os.path.isdir(p) for p in written.values())


def test_bank_split_command_reports_shapes(spark, sf0001, scratch, capsys):
    main(["bank-split", "--campaign", f"{sf0001}/bank_marketing.parquet", "--out", scratch])
    checks = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert [c["table"] for c in checks] == ["client", "campaign", "economics"] and all(c["ok"] for c in checks)


def test_input_size_option_applies_cluster_settings(spark, sf0001, scratch, capsys):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        main(["--input-gb", "1", "bank-split", "--campaign", f"{sf0001}/bank_marketing.parquet", "--out", scratch])
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) >= 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    capsys.readouterr()

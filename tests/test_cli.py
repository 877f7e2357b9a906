"""The command-line runner finds every job and writes results where asked."""

from __future__ import annotations

import os
import tempfile

from wareshift.__main__ import main


def test_job_result_written_to_out(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="wareshift-cli-"), "describe")
    main(["describe_table", os.path.join(data_dir, "sf0.01"), "--param", "database=refdata", "--param", "table=branch_dim", "--out", out])
    rows = spark.read.parquet(out).orderBy("ordinal").collect()
    assert [r["column_name"] for r in rows] == ["branch_code", "branch_name", "region_code", "opened_on", "closed_on"]

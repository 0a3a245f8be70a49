"""The command line runs a table job and writes its result."""

from __future__ import annotations

from riffle.__main__ import main
from riffle.plans import table_jobs


def test_command_line_writes_a_job_result(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    out = f"{scratch}/genre"
    main(["genre_kpis", d, "--output", out])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in table_jobs.genre_kpis(spark, d).collect())

"""The command-line runner lists the jobs and stores a job's result as Parquet."""

import os
import tempfile

from gemfin.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"grouped_dataset", "detail_dataset", "task_measures"} <= listed
    assert listed == set(available_jobs())


def test_runs_a_job_into_parquet(spark, tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="gemfin-cli-"), "measures")
    main(["task_measures", tiny, out])
    stored = spark.read.parquet(out)
    assert stored.count() > 0
    assert stored.columns == ["Jaar", "Document", "Gemeenten", "TaakveldBalanspost", "Baten", "Lasten", "Saldo"]

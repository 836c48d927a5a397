"""Jobs run in a session whose configuration names no checkpoint folder."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from martkit.plans.dimensions import dim_branch_initial_job
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
n = dim_branch_initial_job(spark, sys.argv[1]).count()
print("ROWS", n)
"""


def test_dimension_job_without_checkpoint_setting(data_root):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="martkit-noconf-"), PYTHONPATH=repo)
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT, f"{data_root}/sf0.001"], env=env, capture_output=True, text=True, timeout=600
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "ROWS " in out.stdout and int(out.stdout.split("ROWS ")[1].split()[0]) > 0

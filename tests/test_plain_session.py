import os
import subprocess
import sys
import tempfile

JOB = """
import sys
from tallyho.plans.heroes import hero_bfs_distances
from tallyho.session import local_session, shared_dir
spark = local_session(cores=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
print("rows:", hero_bfs_distances(spark, sys.argv[1]).count())
assert shared_dir(spark) == shared_dir(spark)
"""


def test_iterative_jobs_run_in_a_session_without_a_checkpoint_folder(sf0001):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": tempfile.mkdtemp(), "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", JOB, sf0001], env=env, capture_output=True, text=True, timeout=300)
    assert "rows:" in done.stdout, done.stderr[-2000:]

"""Storage of a session that names no shared folder."""

import os
import subprocess
import sys

CODE = """
from gridcast.session import build_session, shared_dir, stored_once
spark = build_session("local[1]", 1)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert stored_once(spark.range(3), "numbers").count() == 3 and shared_dir(spark) == shared_dir(spark)
"""


def test_a_local_session_gets_a_folder_of_its_own(tmp_path):
    done = subprocess.run([sys.executable, "-c", CODE], env={**os.environ, "SPARK_CONF_DIR": str(tmp_path)}, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]

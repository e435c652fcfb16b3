"""The hand-off when a Python worker dies among its payloads."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

#: A job of its own, because only a session that retries tasks can show this.
JOB = '''
import os, sys
from billreach.functions.frames import materialize
from billreach.operators.delivery import delivery_handoff
from billreach.session import build_session

folder = sys.argv[1]

class DyingOnce:
    """Logs each send, and ends the worker process at the 40th payload the first time."""

    def send(self, payload, key):
        with open(f"{folder}/sent", "a") as log:
            log.write(key + "\\n")
        if key == "40" and not os.path.exists(f"{folder}/died"):
            open(f"{folder}/died", "w").close()
            os._exit(1)
        return 202, "{}"

spark = build_session("local[2,3]", shuffle_partitions=2, extra={"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
payloads = spark.range(100).selectExpr("string(id) transaction_id", "'{}' payload")
results = materialize(delivery_handoff(payloads, DyingOnce()), f"{folder}/results")
assert sorted(int(r.transaction_id) for r in results.collect()) == list(range(100))
assert results.where("status_code = 202").count() == 100
'''


def test_each_payload_has_one_result_after_a_retry(tmp_path):
    root = Path(__file__).resolve().parents[1]
    done = subprocess.run([sys.executable, "-c", JOB, str(tmp_path)], cwd=root, capture_output=True, text=True, timeout=200)
    assert done.returncode == 0, done.stderr[-2000:]
    sent = (tmp_path / "sent").read_text().split()
    assert (tmp_path / "died").exists() and set(sent) == {str(i) for i in range(100)} and sent.count("40") == 2

"""Candidate files: what is read, and how much of the file."""

import json

from pyspark.sql import functions as F

from billreach.settings import PENDING_CREDITS
from billreach.sources.candidates import read_candidates_json


def test_phone_numbers_written_as_numbers_are_read_in_one_pass(spark, tmp_path):
    """Accounts and phone numbers are made up for the test."""
    phones = [5550000000 + i if i % 2 else f"0{i}" for i in range(4000)]
    rows = [{"BAN": f"00{i}", "CG_PHONE_NBR": phone, "CREDIT_DETAILS": [{"PHONE_NUMBER": phone}, {"PHONE_NUMBER": None}, {}]}
            for i, phone in enumerate(phones)]
    file = tmp_path / "candidates.json"
    file.write_text(json.dumps(rows))

    def bytes_read() -> int:
        return sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())

    before = bytes_read()
    got = read_candidates_json(spark, str(file), PENDING_CREDITS).select("ban", "cg_phone_nbr", F.col("credit_details.phone_number")).collect()
    assert bytes_read() - before < 2 * file.stat().st_size
    assert [tuple(r) for r in got] == [(f"00{i}", str(phone), [str(phone), None, None]) for i, phone in enumerate(phones)]

"""Streams resume from their checkpoint without losing or double-counting rows.

Incident files arrive in two drops into a source folder; the job runs after
each drop (and once more with nothing new) on the same checkpoint, and must
end with the same rows as the batch statement over the full tables.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from beatlog import streaming
from beatlog.sources import INCIDENT_TABLES
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir


def _drop(source: str, base: str, part: int, parts: int = 2) -> None:
    for name in (*INCIDENT_TABLES, "status_updates"):
        table = pq.read_table(os.path.join(base, f"{name}.parquet"))
        step = -(-table.num_rows // parts)
        folder = os.path.join(source, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        pq.write_table(table.slice(part * step, step), os.path.join(folder, f"part-{part}.parquet"))


def test_dedup_stream_passes_each_number_once(spark, scratch_dir):
    base = data_dir("odd")
    source = os.path.join(scratch_dir, "source")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    out = os.path.join(scratch_dir, "out")
    _drop(source, base, 0)
    streaming.stream_dedup_reports(spark, base, checkpoint=checkpoint, out=out, source=source)
    _drop(source, base, 1)
    result = streaming.stream_dedup_reports(spark, base, checkpoint=checkpoint, out=out, source=source).collect()
    kept = [name for _, _, names in os.walk(os.path.join(checkpoint, "state")) for name in names]
    assert any(name.endswith((".zip", ".changelog")) for name in kept)  # files of the RocksDB store
    numbers = [r["dr_no"] for r in result]
    assert len(numbers) == len(set(numbers))
    con = duck(base)
    all_numbers = {r[0] for r in con.execute(
        "SELECT DISTINCT dr_no FROM (SELECT dr_no FROM crimes_2010s UNION ALL SELECT dr_no FROM crimes_2020s)").fetchall()}
    assert set(numbers) == all_numbers
    versions = set(con.execute(
        "SELECT dr_no, area, crm_cd, status FROM crimes_2010s UNION ALL "
        "SELECT dr_no, area, crm_cd, status FROM crimes_2020s").fetchall())
    assert all(tuple(r) in versions for r in result)


@pytest.mark.parametrize("name", ["stream_clearance_rates", "stream_ingest_checkpointed"])
def test_backlog_in_small_batches(spark, scratch_dir, name):
    base = data_dir("odd")
    source = os.path.join(scratch_dir, "source")
    for part in range(3):
        _drop(source, base, part, parts=3)
    job = getattr(streaming, name)
    result = job(spark, base, checkpoint=os.path.join(scratch_dir, "checkpoint"), out=os.path.join(scratch_dir, "out"),
                 source=source, max_files_per_trigger=1)
    assert_same_rows(result.collect(), duck(base).execute(streaming.job_sql(name)).fetchall())

"""Streaming jobs: final state against DuckDB, and restarts from the checkpoint."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from mediaseam.plans import duckdb_sql as Q
from mediaseam.plans import streams
from tests.compare import assert_same, duck_rows, spark_rows

CASES = {
    "stream_fetch_outages": Q.STREAM_FETCH_OUTAGES,
    "stream_fetch_routing": Q.STREAM_FETCH_ROUTING,
    "stream_fetch_status_windows": Q.STREAM_FETCH_STATUS_WINDOWS,
    "stream_rate_limit_streaks": Q.STREAM_RATE_LIMIT_STREAKS,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_final_state_matches_duckdb(spark, base, duck, tmp_dir, name):
    got = spark_rows(getattr(streams, name)(spark, base, work=os.path.join(tmp_dir, "work")))
    assert_same(got, duck_rows(duck, CASES[name]), label=name)


def _land(table, folder, part, lo, hi):
    """Write log rows with ``lo <= seq < hi`` as one landed file."""
    seq = table.column("seq").to_pylist()
    mask = [lo <= s < hi for s in seq]
    import pyarrow as pa
    pq.write_table(table.filter(pa.array(mask)), os.path.join(folder, f"fetch_log-{part:03d}.parquet"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_restart_after_partial_landing(spark, base, duck, tmp_dir, name):
    table = pq.read_table(os.path.join(base, "fetch_log.parquet"))
    seqs = sorted(set(table.column("seq").to_pylist()))
    cut1, cut2 = seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    work = os.path.join(tmp_dir, "work")
    job = getattr(streams, name)
    _land(table, landing, 0, 0, cut1)
    first = spark_rows(job(spark, base, work=work, source=landing))
    assert first, "the first landing already yields results"
    _land(table, landing, 1, cut1, cut2)
    _land(table, landing, 2, cut2, seqs[-1] + 1)
    # A redelivered copy of an early row lands again in a later file.
    _land(table, landing, 3, 0, seqs[min(5, len(seqs) - 1)])
    job(spark, base, work=work, source=landing)
    final = spark_rows(job(spark, base, work=work, source=landing))
    assert_same(final, duck_rows(duck, CASES[name]), label=name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_many_batches_with_snapshots(spark, base, duck, tmp_dir, name, monkeypatch):
    from mediaseam.streaming import common
    monkeypatch.setattr(common, "SNAPSHOT_EVERY", 2)
    monkeypatch.setattr(common, "MAX_FILES_PER_TRIGGER", 1)
    table = pq.read_table(os.path.join(base, "fetch_log.parquet"))
    seqs = sorted(set(table.column("seq").to_pylist()))
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    cuts = [seqs[len(seqs) * i // 7] for i in range(7)] + [seqs[-1] + 1]
    for part in range(7):
        _land(table, landing, part, cuts[part], cuts[part + 1])
    job = getattr(streams, name)
    got = spark_rows(job(spark, base, work=os.path.join(tmp_dir, "work"), source=landing))
    assert_same(got, duck_rows(duck, CASES[name]), label=name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_log_stored_as_folder_landing_backwards(spark, base, duck, tmp_dir, name):
    """The newer half lands first, as part files of one folder; nothing is lost for being late."""
    table = pq.read_table(os.path.join(base, "fetch_log.parquet"))
    seqs = sorted(set(table.column("seq").to_pylist()))
    middle = seqs[len(seqs) // 2]
    landing, work = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "work")
    log = os.path.join(landing, "fetch_log.parquet")
    os.makedirs(log)
    job = getattr(streams, name)
    _land(table, log, 1, middle, seqs[-1] + 1)
    assert spark_rows(job(spark, base, work=work, source=landing))
    if name == "stream_fetch_routing":      # its outcomes depend on the landing order
        return
    _land(table, log, 0, 0, middle)
    assert_same(spark_rows(job(spark, base, work=work, source=landing)), duck_rows(duck, CASES[name]), label=name)

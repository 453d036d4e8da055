"""Refreshing the search index, and search within the companies and years that a question names."""

import os
import re

import pytest
from pyspark.sql import functions as F
from marketlens.plans import search
from marketlens.plans.common import staged_filings
from marketlens.session import new_work_dir
from marketlens.sources import snapshots


def _chunks(df):
    return {r.id: (r.business, r.date, r.metadata.chunk_text, r["values"]) for r in df.collect()}


def test_refresh_changes_only_what_differs(spark, small):
    wh = new_work_dir(spark, "test-refresh")
    landed = spark.read.parquet(f"{small}/chunk_store.parquet")
    new = {r.id: r.metadata.chunk_text for r in search.chunk_records_job(spark, small).collect()}
    current = {(r.business, r.date) for r in staged_filings(spark, small).collect()}

    def marked(text, mode):
        return F.array(F.lit(9.0).cast("float"))

    before = _chunks(landed)
    rows = {(r.business, r.date): r for r in search.refresh_index(spark, small, marked, wh).collect()}
    after = _chunks(snapshots.read_current(spark, f"{wh}/chunk_store"))
    checked = {v[:2] for v in before.values()} & current
    assert rows.keys() == checked and checked
    assert {i: v for i, v in before.items() if v[:2] not in checked} == {i: v for i, v in after.items() if v[:2] not in checked}
    for key, r in rows.items():
        old, now = ({i: v for i, v in side.items() if v[:2] == key} for side in (before, after))
        assert {i: v[2] for i, v in now.items()} == {i: t for i, t in new.items() if i.rsplit("_", 1)[0] == "_".join(key)}
        kept = [i for i in now if i in old and old[i][2] == now[i][2]]
        assert (r.n_kept, r.n_changed, r.n_added, r.n_removed) == (
            len(kept), len(now.keys() & old.keys()) - len(kept), len(now.keys() - old.keys()), len(old.keys() - now.keys()))
        assert all(now[i][3] == (old[i][3] if i in kept else [9.0]) for i in now)
    again = search.refresh_index(spark, small, marked, wh).collect()
    assert all(r.n_changed == r.n_added == r.n_removed == 0 for r in again)
    assert _chunks(snapshots.read_current(spark, f"{wh}/chunk_store")) == after

"""Jobs that survive stops: the export and the streaming extraction."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from helpers import RHEA, citation, corpus

from idharvest.plans import resumable
from idharvest.plans.corpus import corpus_matches
from idharvest.plans.resumable import resumable_export
from idharvest.streaming import incremental as INC


A, B = [f"/corpus/articles/J{i % 5}/a{i}.txt" for i in range(30)], "/corpus/abstracts/b.xml.gz"


def _corpus(spark, numbers, changed=()):
    """Articles made up for the test, those in `changed` in a second version, and one archive."""
    text = "==== Body\nSee RHEA:{} and RHEA:{}."
    files = [(A[i], text.format(10000 + i, 20000 + i), datetime(2026, 1, 1)) for i in numbers]
    files += [(A[i], text.format(30000 + i, 40000 + i), datetime(2026, 2, 1)) for i in changed]
    return corpus(spark, files, [(1, B)], [(1, 1, citation("5", ["RHEA:55555 in an abstract"]))])


def _export(spark, found, out, **stop):
    return resumable_export(spark, found, lambda part: corpus_matches(part, [RHEA]), out, part_bytes=100, **stop)


def _write_chunk(spark, folder, name, rows):
    """Write one arriving listing file `<folder>/<name>.parquet`."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pa.table(
        {
            "path": pa.array([r[0] for r in rows], pa.string()),
            "file_name": pa.array([r[0].rsplit("/", 1)[-1] for r in rows], pa.string()),
            "modified": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
            "length": pa.array([len(r[1] or "") for r in rows], pa.int64()),
            "text": pa.array([r[1] for r in rows], pa.string()),
        }
    )
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_streaming_extraction_with_revisions_and_late_rows(spark, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    a, b = "/corpus/articles/J/a.txt", "/corpus/articles/J/b.txt"
    chunks = [
        [(a, "==== Body\nRHEA:11111 and RHEA:11111.", datetime(2026, 1, 1)), (b, "==== Body\nRHEA:22222.", datetime(2026, 1, 2))],
        [(a, "==== Body\nRHEA:33333 only.", datetime(2026, 2, 1))],
        # A late row with an older version, and an identical repeat.
        [(a, "==== Body\nRHEA:44444 stale.", datetime(2026, 1, 15)), (b, "==== Body\nRHEA:22222.", datetime(2026, 1, 2))],
        [(b, None, datetime(2026, 3, 1))],
    ]

    def stream():
        return INC.listing_stream(spark, incoming, files_per_batch=1)

    for i, rows in enumerate(chunks[:2]):
        _write_chunk(spark, incoming, f"chunk{i}", rows)
    INC.run_incremental_extraction(stream(), [RHEA], state, ckpt)
    mid = sorted((r.source_path, r.token) for r in INC.current_matches(spark, state).collect())
    assert mid == [(a, "RHEA:33333"), (b, "RHEA:22222")]
    # Restart after more input arrived.
    for i, rows in enumerate(chunks[2:], start=2):
        _write_chunk(spark, incoming, f"chunk{i}", rows)
    INC.run_incremental_extraction(stream(), [RHEA], state, ckpt)
    final = sorted((r.source_path, r.token) for r in INC.current_matches(spark, state).collect())
    assert final == [(a, "RHEA:33333")]
    counts = {(r.pattern_name, r.token): r["count"] for r in INC.running_token_counts(spark, state).collect()}
    assert counts == {("rhea", "RHEA:33333"): 1}
    daily = sorted((str(r.day), r.matches, r.files) for r in INC.daily_matches(spark, state).collect())
    assert daily == [("2026-01-01", 2, 1), ("2026-01-02", 1, 1), ("2026-01-15", 1, 1), ("2026-02-01", 1, 1)]
    # A third run with nothing new changes nothing.
    INC.run_incremental_extraction(stream(), [RHEA], state, ckpt)
    assert sorted((r.source_path, r.token) for r in INC.current_matches(spark, state).collect()) == final


def test_restarted_export_extracts_only_unfinished_files(spark, sf0001, scratch_dir):
    from idharvest import jobs
    from idharvest.sources.corpus import Corpus

    want = jobs.accession_export(spark, sf0001)
    out, whole = f"{scratch_dir}/export", Corpus.load(spark, sf0001)
    resumable_export(spark, whole, lambda part: jobs.P.corpus_matches(part, jobs._rules(spark, sf0001, ["accessions"])), out, part_bytes=50_000, max_parts=2)
    left = resumable.pending_corpus(whole, resumable.pending_files(spark, whole, out))
    assert 0 < left.article_files.count() < whole.article_files.count()
    assert 0 < left.citation_records.count() < whole.citation_records.count()
    got = jobs.resumable_corpus_export(spark, sf0001, out)
    assert want.count() > 0 and want.exceptAll(got).count() == got.exceptAll(want).count() == 0

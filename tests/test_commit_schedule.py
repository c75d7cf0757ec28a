"""Watermarks and partition commits against a batch-by-batch simulation in plain Python."""

import datetime as dt

import pytest

from quayside.plans import commits


def simulate(rows, batches, lag=5, delay=60):
    """rows: (batch, source, event_seconds, part, part_start_seconds); batches: sorted batch ids."""
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r[0], []).append(r)
    source_max, wm, out_wm = {}, None, {}
    first, commits_, delivered, rows_at, total = {}, {}, {}, {}, {}
    for b in batches:
        touched = set()
        for _, src, ev, part, start in by_batch.get(b, []):
            source_max[src] = max(source_max.get(src, ev), ev)
            delivered[part] = delivered.get(part, 0) + 1
            total[part] = total.get(part, 0) + 1
            touched.add((part, start))
        if source_max:
            cand = min(source_max.values()) - lag
            wm = cand if wm is None else max(wm, cand)
        out_wm[b] = wm
        starts = {p: s for _, _, _, p, s in rows}
        for part in delivered:
            s = starts[part]
            ready = wm is not None and wm > s + delay
            if not ready:
                continue
            if part not in first:
                first[part] = b
                commits_[part] = 1
                rows_at[part] = delivered[part]
            elif part in {p for p, _ in touched}:
                commits_[part] += 1
    return out_wm, first, commits_, rows_at, total


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_schedule_matches_simulation(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    stored = commits.stored_ads_batched(spark, tables).select(
        "batch", "kafka_partition", "event_seconds", "logday", "h", "m").collect()
    msgs, batch_list = commits.ad_batches(spark, tables)
    batches = sorted(r["batch"] for r in batch_list.collect())
    rows = [(r["batch"], r["kafka_partition"], r["event_seconds"], (r["logday"], r["h"], r["m"]),
             r["event_seconds"] - r["event_seconds"] % 60) for r in stored]
    wm, first, ncommits, rows_at, total = simulate(rows, batches)

    origin = int(commits.BATCH_ORIGIN.timestamp())
    got_wm = {int((r["batch_start"].replace(tzinfo=dt.timezone.utc).timestamp() - origin) // 10):
              r["watermark"] for r in commits.watermark_progress(spark, tables).collect()}
    assert set(got_wm) == set(batches)
    for b in batches:
        g = got_wm[b]
        g = None if g is None else int(g.replace(tzinfo=dt.timezone.utc).timestamp())
        assert g == wm[b], (b, g, wm[b])

    got = {(r["logday"], r["h"], r["m"]): r for r in commits.partition_commit(spark, tables).collect()}
    assert set(got) == set(total)
    for part, r in got.items():
        if part in first:
            start = r["first_commit"].replace(tzinfo=dt.timezone.utc).timestamp()
            assert int((start - origin) // 10) == first[part], part
            assert r["commits"] == ncommits[part] and r["rows_at_first_commit"] == rows_at[part], part
        else:
            assert r["first_commit"] is None and r["rows_at_first_commit"] is None, part
        assert r["rows"] == total[part]
    pending = {(r["logday"], r["h"], r["m"]) for r in commits.flush_pending(spark, tables).collect()}
    assert pending == set(total) - set(first)


def test_reject_reasons_and_commit_lag_agree_with_other_reports(spark, data_root):
    from quayside.plans import decoding

    tables = f"{data_root}/sf0.001"
    by_reason = {}
    for r in commits.reject_reasons(spark, tables).collect():
        by_reason[r["reason"]] = by_reason.get(r["reason"], 0) + r["rejected"]
    want = {}
    for r in decoding.decode_rejects(spark, tables).collect():
        want[r["reason"]] = want.get(r["reason"], 0) + 1
    assert by_reason == want
    lags = commits.commit_lag(spark, tables).collect()
    committed = [r for r in lags if r["first_commit"] is not None]
    # A partition commits only once the watermark exceeds its start plus one minute,
    # and the watermark trails every event by five seconds.
    assert all(r["commit_lag_seconds"] > 60 for r in committed)
    assert {(r["logday"], r["h"], r["m"]) for r in lags if r["first_commit"] is None} == \
        {(r["logday"], r["h"], r["m"]) for r in commits.flush_pending(spark, tables).collect()}

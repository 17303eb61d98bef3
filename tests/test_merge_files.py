"""Merging raw-file match rows into the match table, against a brute-force pick."""

from __future__ import annotations

from crease.plans import loading
from crease.sources import match_files as mf
from crease.sources.tables import match_info, read_table

COLS = ["date", "city", "team1", "team2", "toss_winner", "toss_decision", "winner", "player_of_match"]


def test_newest_version_wins(spark, sf001):
    cands = {}
    for r in match_info(spark, sf001).collect():
        order = (r.updated_at, 0, "", 0)
        cands.setdefault(r.match_id, []).append((order, "table", r.updated_at, [r[c] for c in COLS]))
    files = read_table(spark, sf001, "match_files")
    for r in mf.load_match_files(files).matches.collect():
        if r.match_id is None:
            continue
        order = (r.modified_at, 1, r.file_path, r.line_no)
        cands.setdefault(r.match_id, []).append((order, "file", r.modified_at, [r[c] for c in COLS]))
    expected = {}
    for mid, versions in cands.items():
        _, source, t, values = max(versions, key=lambda v: v[0])
        expected[mid] = (source, t, *values)
    got = {r.match_id: tuple(r)[1:] for r in loading.merge_match_files_into_matches(spark, sf001).collect()}
    assert got == expected

"""The streaming Borda tally: stopped after two batches and resumed, it ends
with the same standings as the batch Borda job."""

from __future__ import annotations

from quartet.jobs import voting
from quartet.sources.tables import read_table
from quartet.streaming import tally


def test_restarted_stream_matches_batch_borda(spark, sf_small, tmp_path):
    table = read_table(spark, sf_small, "election_ballots")
    source = tally.stage_as_stream_source(table, str(tmp_path / "landing"), files=6)
    out = str(tmp_path / "state")
    tally.run_tally(spark, source, table.schema, out, files_per_trigger=1, max_batches=2)
    tally.run_tally(spark, source, table.schema, out, files_per_trigger=2)
    got = sorted(map(tuple, tally.current_standings(spark, out).collect()))
    expected = sorted(map(tuple, voting.borda_count(spark, sf_small).collect()))
    assert got == expected

"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file reads the input tables by their names and computes the
same rows as the job of that name; the energy chain is composed from shared
fragments in ``energy.py``, telemetry cleaning and reports in ``telemetry.py`` and the
ballot-sheet steps in ``voting.py``, exact consensus and its comparisons with
Borda in ``consensus.py``.  The tests compare each job with its SQL.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def all_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name)) as f:
                out[name[:-4]] = f.read()
    from quartet.plans.sql import consensus, energy, telemetry, voting
    out.update(energy.QUERIES)
    out.update(telemetry.QUERIES)
    out.update(voting.QUERIES)
    out.update(consensus.QUERIES)
    return out

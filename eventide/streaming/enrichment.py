"""Streaming enrichment with the latest dimension row received so far.

Action lines and user lines share one stream. State per id is the latest user
line (line id, gender, city). Within a micro-batch an id's lines are applied in
line-id order: a user line replaces the state, an action line is emitted with the
state as it is at that moment, so a user line that arrives later never applies
backwards. Lines at or below the last applied line id are replays and skipped.
State is one user line per id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.sources.lines import delimited

OUTPUT_SCHEMA = ("line_id long, id long, event_id string, cnt int, gender string, city string, "
                 "dim_line_id long")
STATE_SCHEMA = "dim_line_id long, gender string, city string, last_line_id long"


def _enrich(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (ident,) = key
    dim, last = (None, -1)
    if state.exists:
        d_id, g, c, last = state.get
        dim = (d_id, g, c) if d_id is not None else None
    rows = pd.concat(list(batches), ignore_index=True).drop_duplicates("line_id").sort_values("line_id")
    rows = rows[rows["line_id"] > last]
    if rows.empty:
        return
    out = []
    for r in rows.itertuples(index=False):
        if r.kind == "dim":
            dim = (int(r.line_id), r.f2, r.f3)
        else:
            out.append((int(r.line_id), ident, r.f2, int(r.cnt), dim[1] if dim else None, dim[2] if dim else None,
                        dim[0] if dim else None))
    state.update((dim[0] if dim else None, dim[1] if dim else None, dim[2] if dim else None,
                  int(rows["line_id"].iloc[-1])))
    if out:
        yield pd.DataFrame(out, columns=["line_id", "id", "event_id", "cnt", "gender", "city", "dim_line_id"])


def enrich_actions(lines: DataFrame) -> DataFrame:
    """Enriched action lines for a stream of text lines (channels ``act`` and ``dim``)."""
    acts = delimited(lines.where(F.col("channel") == "act"), "line", ["id", "f2", "cnt"],
                     {"id": "long", "cnt": "int"}).where("_valid")
    dims = delimited(lines.where(F.col("channel") == "dim"), "line", ["id", "f2", "f3"], {"id": "long"}).where("_valid")
    both = (acts.select("line_id", "id", F.lit("act").alias("kind"), "f2", F.lit(None).cast("string").alias("f3"),
                        "cnt")
            .unionByName(dims.select("line_id", "id", F.lit("dim").alias("kind"), "f2", "f3",
                                     F.lit(None).cast("int").alias("cnt"))))
    return both.groupBy("id").applyInPandasWithState(_enrich, OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                                     GroupStateTimeout.NoTimeout)

"""User-defined functions: a scalar pandas UDF, a table function, and user-defined
aggregates with their own accumulators.

``run_accumulator`` runs an accumulator the way a distributed aggregate must:
each partition folds its rows into one partial state per key (``mapInPandas``),
the partial states of a key are merged (at most one per partition, so a hot key
never gathers its raw rows in one place), and the merged state is finished.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import StringType, StructType


@pandas_udf(StringType())
def upper_text(s: pd.Series) -> pd.Series:
    """Upper-case text by Unicode full case mapping ('ß' -> 'SS'), independent of locale."""
    return s.map(lambda v: v.upper() if isinstance(v, str) else None)


@udtf(returnType="pos: int, part: string, length: int", useArrow=True)
class SplitParts:
    """Table function: one row ``(pos, part, length)`` per field of a separated string.

    Trailing empty fields are dropped; leading and inner empty fields are kept, and an empty text is one empty field.
    """

    def eval(self, text: str | None, sep: str = ","):
        if text is None:
            return
        parts = text.split(sep)
        while text and parts and parts[-1] == "":
            parts.pop()
        for i, p in enumerate(parts, 1):
            yield i, p, len(p)


def register_udfs(spark: SparkSession) -> None:
    """Register the library's functions for use from SQL (``upper_text``, ``split_parts``)."""
    spark.udf.register("upper_text", upper_text)
    spark.udtf.register("split_parts", SplitParts)


def process_rows(df: DataFrame, fn, schema: str, setup=None, teardown=None) -> DataFrame:
    """Zero or more output rows per input batch through ``fn(batch, context)``.

    ``setup()`` runs once per task before the first batch and its result is passed as
    ``context``; ``teardown(context)`` runs once per task at the end, also after an
    error. Batches are Arrow-backed pandas frames of one partition.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = setup() if setup else None
        try:
            for b in batches:
                out = fn(b, ctx)
                if out is not None and len(out):
                    yield out
        finally:
            if teardown:
                teardown(ctx)

    return df.mapInPandas(run, schema=schema)


@dataclass(frozen=True)
class Accumulator:
    """An aggregate given as pandas functions over per-key state columns.

    ``accumulate(rows) -> state`` folds raw rows of one key (a DataFrame) into a
    one-row state dict; ``merge(states) -> state`` combines states of one key;
    ``finish(state)`` gives the output columns as a dict, or a list of dicts for an
    aggregate that returns any number of rows.
    """

    state_schema: str
    output_schema: str
    accumulate: object
    merge: object
    finish: object


def run_accumulator(df: DataFrame, keys: Sequence[str], acc: Accumulator) -> DataFrame:
    key_schema = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    keys = list(keys)
    columns = keys + StructType.fromDDL(acc.output_schema).names

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = []
        for b in batches:
            for key, rows in b.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                parts.append({**dict(zip(keys, key)), **acc.accumulate(rows)})
        if parts:
            # a partition may hold a key in several Arrow batches: merge them here too
            p = pd.DataFrame(parts)
            out = []
            for key, states in p.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                out.append({**dict(zip(keys, key)), **acc.merge(states)})
            yield _nulls(pd.DataFrame(out), keys)

    def final(states: pd.DataFrame) -> pd.DataFrame:
        key = {k: states[k].iloc[0] for k in keys}
        done = acc.finish(acc.merge(states))
        return pd.DataFrame([{**key, **row} for row in ([done] if isinstance(done, dict) else done)], columns=columns)

    partials = df.mapInPandas(partial, schema=f"{key_schema}, {acc.state_schema}")
    return partials.groupBy(*keys).applyInPandas(final, schema=f"{key_schema}, {acc.output_schema}")


def _nulls(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    for k in keys:
        pdf[k] = pdf[k].astype(object).where(pdf[k].notna(), None)
    return pdf


def _mean_accumulate(rows: pd.DataFrame) -> dict:
    v = rows["value"].dropna()
    return {"rows": int(len(rows)), "n": int(len(v)), "total": float(v.sum())}


def _mean_merge(states: pd.DataFrame) -> dict:
    return {"rows": int(states["rows"].sum()), "n": int(states["n"].sum()), "total": float(states["total"].sum())}


def _mean_finish(state: dict) -> dict:
    return {"users": state["rows"], "avg_age": state["total"] / state["n"] if state["n"] else None}


# Mean of a ``value`` column per key, with the row count; merges by adding sums and counts.
MEAN = Accumulator("rows long, n long, total double", "users long, avg_age double",
                   _mean_accumulate, _mean_merge, _mean_finish)


def largest(n: int, value: str) -> Accumulator:
    """The ``n`` largest values of the column ``value`` per key, one row each with its rank ``rn``; nulls are left out."""
    def merge(states: pd.DataFrame) -> dict:
        return {"top": sorted((v for top in states["top"] for v in top), reverse=True)[:n]}

    return Accumulator("top array<long>", f"rn int, {value} long", lambda rows: {"top": rows[value].dropna().nlargest(n).astype("int64").tolist()},
                       merge, lambda state: [{"rn": i, value: v} for i, v in enumerate(state["top"], 1)])


def java_split(text, sep: str = ","):
    """Split like a Java ``String.split``: trailing empty fields are dropped.

    Leading and inner empty fields are kept; a string of separators only gives no
    fields, and an empty string one empty field.
    """
    stripped = F.regexp_replace(text, f"(?:{sep})+$", "")
    return F.when(text.isNull(), F.lit(None)).when((stripped == "") & (text != ""), F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, sep, -1))

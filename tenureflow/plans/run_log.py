"""Which export runs a stored result has taken in, and what each of them held then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenureflow.operators.versions import row_fingerprint
from tenureflow.sources import sinks

_ENTRY = "step bigint, base bigint, run bigint, rows bigint, content string, state string"


class RunLog:
    """The runs of ``export`` beside those recorded under ``path``.

    A run is known by its time, its number of rows and a sum of its rows' hashes, so a
    run that was replaced by as many other rows is noticed. ``pending`` lists the runs
    that are new or hold something else now; ``changed`` says whether one of the latter is
    among them, so that the stored result has to be built anew. ``states`` are the
    folders of the steps since it was last built anew. Only a row per run reaches the
    driver; finding them is one aggregation without a wide shuffle.
    """

    def __init__(self, export: DataFrame, path: str):
        self.spark, self.path = export.sparkSession, path
        content = F.sum(row_fingerprint(export.columns)[0].cast("decimal(20,0)")).cast("string")
        runs = export.groupBy(self.key().alias("run")).agg(F.count("*").alias("rows"), content.alias("content")).collect()
        self.found = {r["run"]: (r["rows"], r["content"]) for r in runs}
        log = sinks.read_if_stored(self.spark, path, _ENTRY)
        entries = [] if log is None else log.orderBy("step").collect()
        done = {r["run"]: (r["rows"], r["content"]) for r in entries}
        self.step = entries[-1]["step"] if entries else 0
        self.base = entries[-1]["base"] if entries else None
        self.states = list(dict.fromkeys(r["state"] for r in entries if r["base"] == self.base))
        self.pending = sorted(r for r, held in self.found.items() if done.get(r) != held)
        self.changed = any(r in done for r in self.pending)

    @staticmethod
    def key() -> Column:
        """A run's time as a number."""
        return F.unix_micros("exported_at")

    def rows_of(self, export: DataFrame, runs: list[int]) -> DataFrame:
        """The rows of some runs; the time range reaches the scan as a pushed filter."""
        first, last = (F.timestamp_micros(F.lit(r)) for r in (runs[0], runs[-1]))
        return export.where(F.col("exported_at").between(first, last) & self.key().isin(runs))

    def record(self, runs: list[int], state: str, anew: bool = False) -> None:
        """Note that the result in ``state`` has taken in ``runs``, as one appended file."""
        self.step += 1
        if anew or self.base is None:
            self.base, self.states = self.step, []
        self.states.append(state)
        rows = [(self.step, self.base, run, *self.found[run], state) for run in runs]
        self.spark.createDataFrame(rows, _ENTRY).coalesce(1).write.mode("append").parquet(self.path)

"""Fetch numbered pages of a paged JSON web service in parallel.

The page count is unknown in advance, so pages are requested in waves: a
wave of page numbers for every source still open is spread over the
executors, each task calling ``fetch(source, page, per_page)`` for its pages.
Each wave is written to a staging folder before it is inspected, so no page
is ever requested twice.  A source closes at its first page that is not HTTP
200 or is an empty JSON array; waves double in size up to ``max_wave``.
The HTTP call is the only per-row Python here: it is network I/O.
"""

from __future__ import annotations

import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.feed import is_end_page
from strata.workdir import new_work_dir

Fetch = Callable[[int, int, int], "tuple[int, str | None]"]
RESPONSE_SCHEMA = "source bigint, page int, status int, body string"


def http_fetch(url_template: str, timeout: float = 30.0) -> Fetch:
    """A ``fetch`` for a real service: GET ``url_template`` formatted with
    ``source``, ``page`` and ``per_page``; returns (status, body)."""
    def fetch(source: int, page: int, per_page: int):
        url = url_template.format(source=source, page=page, per_page=per_page)
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")
    return fetch


def _ship_by_value(obj) -> None:
    """Send the code of ``obj`` (and of this module) with each task, so executors
    need neither installed: cloudpickle then pickles those modules by value."""
    for name in {getattr(obj, "__module__", None), getattr(type(obj), "__module__", None), __name__}:
        if name and name in sys.modules and name not in ("__main__", "builtins") and not name.startswith("pyspark"):
            cloudpickle.register_pickle_by_value(sys.modules[name])


def _wave_fetcher(fetch: Fetch, per_page: int):
    def run(batches):
        for pdf in batches:
            out = [(s, p, *fetch(int(s), int(p), per_page)) for s, p in zip(pdf["source"], pdf["page"])]
            yield pd.DataFrame(out, columns=["source", "page", "status", "body"])
    return run


def fetch_pages(
    spark: SparkSession,
    fetch: Fetch,
    sources: Sequence[int] = (0,),
    per_page: int = 50,
    first_page: int = 1,
    first_wave: int = 16,
    max_wave: int = 1024,
    max_pages: int | None = None,
    staging: str | None = None,
) -> DataFrame:
    """All responses of every source from ``first_page`` up to and including its end page.

    ``max_pages``, if given, bounds the pages requested per source, so a service
    that never returns an end page cannot page forever: a source still open
    after that many pages is reported by an error, never silently cut.
    """
    staging = staging or new_work_dir(spark, "fetch")
    _ship_by_value(fetch)
    open_sources = list(sources)
    lo, size, wave_no = first_page, first_wave, 0
    while open_sources:
        hi = lo + size if max_pages is None else min(lo + size, first_page + max_pages)
        if hi == lo:
            raise RuntimeError(f"sources {open_sources[:10]} did not end within {max_pages} pages")
        pages = F.explode(F.sequence(F.lit(lo), F.lit(hi - 1))).alias("page")
        requests = spark.createDataFrame([(s,) for s in open_sources], "source bigint").select("source", pages)
        n_tasks = max(1, min(len(open_sources) * (hi - lo), spark.sparkContext.defaultParallelism * 4))
        wave = requests.repartition(n_tasks).mapInPandas(_wave_fetcher(fetch, per_page), RESPONSE_SCHEMA)
        wave.write.parquet(f"{staging}/wave={wave_no}")
        stored = spark.read.schema(RESPONSE_SCHEMA).parquet(f"{staging}/wave={wave_no}")
        ended = {r[0] for r in stored.where(is_end_page()).select("source").distinct().collect()}
        open_sources = [s for s in open_sources if s not in ended]
        lo, size, wave_no = hi, min(size * 2, max_wave), wave_no + 1
    everything = spark.read.schema(RESPONSE_SCHEMA).parquet(*[f"{staging}/wave={i}" for i in range(wave_no)])
    ends = everything.where(is_end_page()).groupBy("source").agg(F.min("page").alias("end_page"))
    return everything.join(F.broadcast(ends), "source").where(F.col("page") <= F.col("end_page")).drop("end_page")

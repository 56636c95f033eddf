"""Drops lines that many documents share, but for one copy.

A line's key is the line without white space at its ends and with A to Z in
lower case.  Keys of at least ``min_chars`` code points found in at least
``min_docs`` documents keep their lines only in the document with the largest
id; all their other lines go.

The index of line hashes is kept as levelled sorted runs.  Documents come in
batches from the largest ids down.  A batch is reduced to one row a key (its
documents and its largest id), leaves out by an anti-join the keys that a run
already holds for ``min_docs`` documents, since their verdict and keeper are
settled, and is stored as a run of its own.  Whenever a level holds ``FAN_OUT``
runs they are merged into one run of the next level.  Merging the last runs
gives every key's totals.  Only hashes, counts and ids are kept and shuffled
for this; each text moves once, to meet the positions of its dropped lines.

Keys are compared by 64-bit hashes.  A null text stays null and an empty one
has a single empty line.  Rows with equal ids and different texts count as
separate documents.  If only documents without an id hold a line, it stays in
all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import WHITE, ascii_lower, free_names, table
from strata.workdir import shared_dir

MIN_CHARS, MIN_DOCS = 20, 3
BATCHES, FAN_OUT = 4, 2


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(text: Column, min_chars: int) -> Column:
    """The hash of each line's key; null for keys that are too short."""
    keys = F.transform(_lines(text), lambda line: ascii_lower(F.btrim(line, F.lit(WHITE))))
    return F.transform(keys, lambda key: F.when(F.char_length(key) >= min_chars, F.xxhash64(key)))


class LineRuns:
    """Levelled sorted runs of (line, n_docs, keeper), one row a line hash in each run."""

    def __init__(self, min_docs: int, fan_out: int = FAN_OUT):
        self.min_docs, self.fan_out = min_docs, fan_out
        self.levels: list[list[DataFrame]] = [[]]

    @staticmethod
    def _stored(run: DataFrame) -> DataFrame:
        return run.repartition("line").sortWithinPartitions("line").checkpoint(eager=True)

    def _merge(self, runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def add(self, batch: DataFrame) -> None:
        """Adds a batch whose ids are all smaller than those of the runs."""
        for run in (run for level in self.levels for run in level):
            batch = batch.join(run.where(F.col("n_docs") >= self.min_docs), "line", "left_anti")
        self.levels[0].append(self._stored(batch))
        for i, level in enumerate(self.levels):
            if len(level) >= self.fan_out:
                if i + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[i + 1].append(self._stored(self._merge(level)))
                level.clear()

    def merged(self) -> DataFrame:
        return self._merge([run for level in self.levels for run in level])


def shared_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES
) -> DataFrame:
    """(line, n_docs, keeper) of every line hash that at least ``min_docs`` documents hold."""
    shared_dir(docs.sparkSession)
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)))
    batch = F.lit(0)
    for cut in cuts:
        batch = batch + F.when(F.col("doc_id") > F.lit(int(cut)), 0).otherwise(1)
    by_line = (
        docs.select("doc_id", batch.alias("batch"), F.explode(F.array_distinct(_hashes(F.col("text"), min_chars))).alias("line"))
        .where(F.col("line").isNotNull())
        .groupBy("batch", "line")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
        .checkpoint(eager=True)
    )
    runs = LineRuns(min_docs)
    for i in range(len(cuts) + 1):
        runs.add(by_line.where(F.col("batch") == i).drop("batch"))
    return runs.merged().where(F.col("n_docs") >= min_docs)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the ascending 0-based positions ``dropped``, in linear time."""
    ends = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(dropped) + 1),
            lambda i: F.slice(lines, F.get(ends, i - 1) + 2, F.get(ends, i) - F.get(ends, i - 1) - 1),
        )
    )


def drop_shared_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES, counts: bool = False
) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with the shared lines gone from ``text``.

    With ``counts`` also ``n_lines``, the lines before, and ``n_dropped``.
    """
    row, pos = free_names(docs, "row_hash", "dropped")
    shared = shared_lines(docs, min_chars, min_docs, batches).select("line", "keeper")
    text_hash = F.xxhash64("text")
    held = docs.select(
        "doc_id", text_hash.alias(row), F.posexplode(_hashes(F.col("text"), min_chars)).alias(pos, "line")
    ).where(F.col("line").isNotNull())
    dropped = (
        held.join(shared, "line")
        .where(F.col("keeper").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("id"), row)
        .agg(F.sort_array(F.collect_set(pos)).alias(pos))
    )
    docs = docs.withColumn(row, text_hash)
    joined = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["id"]) & (docs[row] == dropped[row]), "left")
    lines = _lines(docs["text"])
    kept = F.when(F.col(pos).isNull(), docs["text"]).otherwise(F.array_join(_without(lines, F.col(pos)), "\n"))
    out = [kept.alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns if c != row]
    if counts:
        out += [F.size(lines).cast("long").alias("n_lines"), F.coalesce(F.size(pos), F.lit(0)).cast("long").alias("n_dropped")]
    return joined.select(*out)


def line_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of the text that stays."""
    docs = drop_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"), counts=True)
    kept = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    return docs.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))

"""Token counts of whole texts without keeping token ids.

Every distinct pre-token is tokenized once and its number of tokens kept; a
text's count is the sum over its pre-tokens.  The lookup happens where the
texts are: each worker keeps a bounded table of the pre-tokens it has met, long
ones aside, so nothing is shuffled, while a shuffled table would have to meet
every pair of document and pre-token.

A null or empty text has no tokens; texts may have any length.  Every row is
counted by itself, repeated ones too, and an empty table gives none.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import table, text_bytes
from strata.llm.tokenizing import CACHED_PIECES, LONG_PIECE, piece_counts, pretokens, tokenizer, tokenizer_file

CONTEXT = 1024


def token_count(text: Column, contents: str) -> Column:
    """Tokens of each text by the byte-level BPE tokenizer file ``contents``,
    without added ones; special tokens written in a text count as such."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder, known = tokenizer(contents), piece_counts(contents)
        for texts in batches:
            totals = []
            for text in texts:
                frequencies = Counter(pretokens(text or ""))
                new = [piece for piece in frequencies if piece not in known]
                if new:
                    if len(known) > CACHED_PIECES:
                        known.clear()
                        new = list(frequencies)
                    coded = coder.encode_batch_fast(new, add_special_tokens=False)
                    known.update(zip(new, map(len, coded)))
                totals.append(sum(n * known[piece] for piece, n in frequencies.items()))
                for piece in new:
                    if len(piece) > LONG_PIECE:
                        del known[piece]
            yield pd.Series(totals, dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    contents = tokenizer_file("byte_bpe_50k.json", tokenizers)
    docs = table(spark, data_dir, "documents").select(
        "doc_id", text_bytes(F.col("text")).alias("n_bytes"), token_count(F.col("text"), contents).alias("n_tokens")
    )
    return docs.select("*", (F.col("n_tokens") > CONTEXT).alias("over_limit"))

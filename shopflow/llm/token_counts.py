"""Token counts without token ids.

Within each partition the distinct pre-tokens of the texts are counted once by
the tokenizer and looked up for every occurrence, so the slow part of
tokenizing runs per distinct word and not per word. The lookup stays where the
texts are: no word ever leaves its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.encoding import ChunkEncoder

TEXTS_AT_ONCE = 256


def _count(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = ChunkEncoder(tokenizer, len)
    for batch in batches:
        counts: list[int] = []
        for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
            counts += map(sum, encoder.values([t or "" for t in batch.column(1).slice(i, TEXTS_AT_ONCE).to_pylist()]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                         names=["doc_id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every executor can
    read. Counts equal the library's without begin, end or added special tokens;
    special strings inside a text count as the library reads them. A null text
    counts as empty; repeated rows and null ids are returned as they come.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                           T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return (docs.select(id_col, text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(lambda batches: _count(batches, tokenizer), schema))

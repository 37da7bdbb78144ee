"""Pack tokenised documents into fixed-length training sequences with minimal padding.

Each document is split into full-window chunks and a shorter remainder. Remainders are packed using a plan
computed from their length histogram. A remainder's slot is determined by its index among remainders of the
same length: its index within its partition plus the counts of all preceding partitions. As a result, texts
are tokenised once, no global sort is needed, and a skewed length distribution adds no cost.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starloom.llm.arrays import concat_ranges
from starloom.llm.frames import (
    broadcast_if_small,
    utf8_bytes,
    materialize_and_count,
    distribute_library,
)
from starloom.llm.packing_plan import plan_slots
from starloom.llm.tokens import encoder_for
from starloom.sources.files import HadoopFileSystem
from starloom.sources.staging import materialize
from starloom.sources.tables import create_local_df

# Token ids are stored as little-endian unsigned 32-bit integers; decode them with ``numpy.frombuffer(ids, "<u4")``.
ID_BYTES = 4
_SLOTS_SCHEMA = "length long, first long, pieces long, position long, stride long"
_TEXT_BATCH_SIZE = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    *,
    separator_id: int = 0,
    depth: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of ``window`` tokens.

    Each document is encoded with the ``tokenizers`` JSON in ``tokenizer_file`` and terminated by ``separator_id``.
    The output has the document id, the chunk's ``start``, ``length`` and ``ids``, ``doc_tokens``, ``sequence_id``
    and ``offset``. Every token belongs to exactly one chunk. Sequences are numbered from 0, have no gaps and are
    all full except the last. The plan combines up to ``depth`` remainders by least squares, and more greedily.

    A null or empty text produces only the separator. Every row is packed, including duplicates and null ids;
    remainders of equal length are assigned slots in input order. Long texts span as many sequences as needed.
    Empty input gives empty output. Other columns are ignored, regardless of their names.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spark = docs.sparkSession
    distribute_library(spark)
    definition = spark.sparkContext.broadcast(
        HadoopFileSystem(spark, tokenizer_file).read_text(tokenizer_file)
    )
    texts = docs.select(col(id_col).alias("id"), utf8_bytes(text_col).alias("text"))
    tokenized_df = texts.mapInArrow(
        partial(
            _tokenize_and_chunk,
            definition=definition,
            window=window,
            separator_id=separator_id,
        ),
        f"id {texts.dtypes[0][1]}, start long, length long, ids binary, doc_tokens long, task int, nth long",
    )
    chunks = materialize(
        tokenized_df.withColumn("rest", (col("length") < window).cast("int")), "rest"
    )

    # Each window partition has at most one row per task, regardless of the number of chunks.
    task_window = Window.partitionBy("length").orderBy("task")
    counts = chunks.groupBy("task", "length").count()
    counts, num_rows = materialize_and_count(
        counts.withColumn("before", F.sum("count").over(task_window) - col("count"))
    )
    histogram = np.zeros(window + 1, np.int64)
    max_tasks = 0
    for length, total, num_tasks in (
        counts.groupBy("length").agg(F.sum("count"), count("*")).collect()
    ):
        histogram[length], max_tasks = total, max(max_tasks, num_tasks)

    def add_chunk_index(
        df: DataFrame, task_counts: DataFrame, num_rows: int
    ) -> DataFrame:
        joined_df = df.join(
            broadcast_if_small(task_counts, num_rows), ["task", "length"]
        )
        return joined_df.withColumn("number", col("before") + col("nth"))

    full_chunks = add_chunk_index(
        chunks.filter("rest = 0"), counts.filter(col("length") == window), max_tasks
    )
    full_chunks = full_chunks.withColumns(
        {"sequence_id": col("number"), "offset": lit(0).cast("long")}
    )
    plan = [slots._asdict() for slots in plan_slots(histogram[:window], depth)]
    remainders = add_chunk_index(chunks.filter("rest = 1"), counts, num_rows)
    remainders = _assign_slots(
        remainders,
        create_local_df(spark, plan, StructType.fromDDL(_SLOTS_SCHEMA)),
        window,
        int(histogram[window]),
    )

    columns = [
        col("id").alias(id_col),
        "start",
        "length",
        "ids",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return full_chunks.select(*columns).union(remainders.select(*columns))


def assemble_sequences(
    chunks: DataFrame, window: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return one row per ``pack_documents`` sequence: its ``ids``, unpadded ``tokens`` count and chunk ``lengths``.

    A short sequence is padded to ``window``, unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("tokens")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    num_bytes = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(window) * ID_BYTES
    )
    padded = rpad(
        concatenated,
        num_bytes.cast("int"),
        lit(padding_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "tokens",
        col("pieces.length").alias("lengths"),
    )


def _tokenize_and_chunk(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    window: int,
    separator_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenise and chunk each text. ``nth`` is a chunk's index among those of the same length in its ``task``."""
    encoder = encoder_for(definition.value)
    separator = separator_id.to_bytes(ID_BYTES, "little")
    counts = Counter()
    chunk_bytes = window * ID_BYTES
    for input_batch in batches:
        for batch in (
            input_batch.slice(i, _TEXT_BATCH_SIZE)
            for i in range(0, len(input_batch), _TEXT_BATCH_SIZE)
        ):
            texts = (
                text.decode(errors="replace") for text in batch["text"].to_pylist()
            )
            encoded_docs = [
                encoder.ids(text).astype("<u4").tobytes() + separator for text in texts
            ]
            num_tokens = np.array([len(ids) // ID_BYTES for ids in encoded_docs])
            num_chunks = -(-num_tokens // window)
            row = np.repeat(np.arange(len(batch)), num_chunks)
            start = window * concat_ranges(0 * num_chunks, num_chunks)
            lengths = np.minimum(num_tokens[row] - start, window)
            local_indices = []
            for length in lengths.tolist():
                local_indices.append(counts[length])
                counts[length] += 1
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row),
                    "start": start,
                    "length": lengths,
                    "ids": [
                        ids[i : i + chunk_bytes]
                        for ids in encoded_docs
                        for i in range(0, len(ids), chunk_bytes)
                    ],
                    "doc_tokens": num_tokens[row],
                    "task": np.full(
                        len(row), TaskContext.get().partitionId(), np.int32
                    ),
                    "nth": local_indices,
                }
            )


def _assign_slots(
    remainders: DataFrame, plan: DataFrame, window: int, first_sequence_id: int
) -> DataFrame:
    """Assign each indexed remainder to its slot, splitting it in two if it crosses a sequence boundary."""
    # Safe to broadcast: the plan has a few rows per length below the window size, regardless of corpus size.
    assigned_df = remainders.join(broadcast(plan), "length").filter(
        "number >= first AND number < first + pieces"
    )
    assigned_df = assigned_df.withColumn(
        "position", expr("position + (number - first) * stride")
    )
    head_length = least("length", window - col("position") % window)
    parts = array(
        struct(lit(0).cast("long").alias("skip"), head_length.alias("size")),
        struct(head_length.alias("skip"), (col("length") - head_length).alias("size")),
    )
    return (
        assigned_df.select("*", inline(parts))
        .filter("size > 0")
        .selectExpr(
            "id",
            "start + skip AS start",
            "size AS length",
            f"substring(ids, int(skip * {ID_BYTES} + 1), int(size * {ID_BYTES})) AS ids",
            "doc_tokens",
            f"{first_sequence_id} + (position + skip) DIV {window} AS sequence_id",
            f"(position + skip) % {window} AS offset",
        )
    )

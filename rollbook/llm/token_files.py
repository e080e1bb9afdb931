"""Write a corpus as token ids in Simple-8b files, and read it back.

Each file is a sequence of little-endian 64-bit words: the magic number ``S8BTOKS1``; the number of
documents with a null id, which are stored first; and three :mod:`~rollbook.llm.simple8b` streams
holding the delta-encoded document ids, the document lengths, and the token ids.

A Parquet table named ``index`` in the same folder lists the files and their checksums. Files are ordered
by name. Spark commits the index last and includes only one attempt per task, so files left by failed
or duplicate task attempts are never read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from rollbook.llm.frames import text_or_empty
from rollbook.llm.simple8b import skip_stream, decode, encode
from rollbook.llm.tokenizing import TextEncoder, WordEncoder, supports_wordwise_encoding
from rollbook.llm.words import sizes_to_bounds, iter_chunks
from rollbook.operators.ordered import OrderedRows, total
from rollbook.storage import arrow_uri, create_folder

_MAGIC = int.from_bytes(b"S8BTOKS1", "little")
_WORD_DTYPE = np.dtype("<u8")
_ENCODE_BATCH_BYTES = 4 << 20
_DECODE_BATCH_TOKENS = 1 << 20
_FILES_PER_TASK = 2
_INDEX_SCHEMA = "file string, n_documents long, n_tokens long, crc32 long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    *,
    end_id: int = 0,
    file_tokens: int = 1 << 22,
) -> None:
    """Tokenize each text, append ``end_id``, and write the documents to ``folder`` in ascending id order.

    A null or empty text is encoded as just ``end_id``, long texts are not truncated, and invalid UTF-8
    is replaced with U+FFFD. Rows are not deduplicated. Null ids sort first, and rows sharing an id are
    ordered by text hash. Other columns are ignored, and empty input produces an empty index. The write
    fails if the folder already contains an index.

    Args:
        tokenizer_file: Path to a ``tokenizers`` library definition. It only needs to be readable from
            the driver. Defaults to ``byte_bpe_50k.json`` in the folder given by ``TOKENIZER_DIR``.
        file_tokens: Roll over to a new file once the current one has at least this many tokens.
    """
    spark = docs.sparkSession
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text("utf-8")
    encode_texts = partial(
        _encode_batches, _broadcast_encoder(spark, definition), end_id, file_tokens
    )

    sort_keys = "doc_id", xxhash64("text")
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    create_folder(spark, folder)
    index = sorted_texts.mapInArrow(
        partial(_write_partition, arrow_uri(spark, folder), encode_texts), _INDEX_SCHEMA
    )
    index.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode what :func:`write_token_files` wrote. A file that differs from its checksum is an error.

    Returns:
        Per document: ``doc_id``; ``start``, the number of tokens before it; ``n_tokens``; and ``ids``,
        its tokens as little-endian unsigned 32-bit integers.
    """
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .withColumn("corpus", lit(0))
    )
    index_with_offsets = (
        OrderedRows.by(index, ["corpus"], ["file"])
        .before(start=total("n_tokens"))
        .rows()
    )
    repartitioned = index_with_offsets.select("file", "crc32", "start").repartition(
        index.count() // _FILES_PER_TASK + 1
    )
    read_partition = partial(_read_files, arrow_uri(spark, folder))
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _broadcast_encoder(
    spark: SparkSession, definition: str
) -> Callable[[], TextEncoder]:
    """Broadcast the tokenizer definition and return a getter that lazily builds the encoder.

    Worker processes reuse broadcast values across tasks, so the encoder's word cache is reused too.
    """
    encoder_type = (
        WordEncoder if supports_wordwise_encoding(definition) else TextEncoder
    )
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = encoder_type(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def _encode_batches(
    get_encoder: Callable[[], TextEncoder],
    end_id: int,
    file_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Tokenize the batches, yielding one list of ``(doc_ids, lengths, tokens)`` parts per output file."""
    parts = []
    for chunk in iter_chunks(batches, min(_ENCODE_BATCH_BYTES, file_tokens)):
        ids = get_encoder().encode(chunk["text"])
        parts.append(
            (
                chunk["doc_id"],
                ids.sizes + 1,
                np.insert(ids.values, ids.bounds[1:], end_id),
            )
        )
        if sum(len(tokens) for _, _, tokens in parts) >= file_tokens:
            yield parts
            parts = []
    if parts:
        yield parts


def _write_partition(
    uri: str, encode_texts: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    task = TaskContext.get()
    for file_number, parts in enumerate(encode_texts(batches)):
        id_parts, length_parts, token_parts = zip(*parts)
        doc_ids = pa.concat_arrays(id_parts)
        lengths = np.concatenate(length_parts)
        id_deltas = np.diff(
            doc_ids.drop_null().to_numpy().view(np.uint64), prepend=np.uint64(0)
        )
        header = np.array([_MAGIC, doc_ids.null_count], np.uint64)
        content = np.concatenate(
            [header, *map(encode, (id_deltas, lengths, np.concatenate(token_parts)))],
            dtype=_WORD_DTYPE,
        )
        name = f"tokens-{task.partitionId():07}-{file_number:05}-{task.taskAttemptId()}.s8b"
        with file_system.open_output_stream(f"{folder}/{name}") as output:
            output.write(content)
        row = {
            "file": name,
            "n_documents": len(lengths),
            "n_tokens": int(lengths.sum()),
            "crc32": zlib.crc32(content),
        }
        yield pa.RecordBatch.from_pylist([row])


def _read_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_stream(f"{folder}/{entry['file']}") as source:
            content = source.readall()
        if zlib.crc32(content) != entry["crc32"]:
            raise OSError(f"{entry['file']} differs from its checksum")
        yield from _decode_documents(
            np.frombuffer(content, _WORD_DTYPE), entry["start"]
        )


def _decode_documents(content: np.ndarray, start: int) -> Iterator[pa.RecordBatch]:
    """Decode a file into record batches, processing a bounded number of blocks at a time."""
    if content[0] != _MAGIC:
        raise ValueError("not a file of Simple-8b token ids")
    non_null_ids = pa.array(decode(content[2:]).cumsum().view(np.int64))
    doc_ids = pa.concat_arrays([pa.nulls(int(content[1]), pa.int64()), non_null_ids])
    length_stream = skip_stream(content[2:])
    bounds = sizes_to_bounds(decode(length_stream))
    token_stream = skip_stream(length_stream)
    for first, last in pairwise(
        np.flatnonzero(
            np.diff(bounds[1:] // _DECODE_BATCH_TOKENS, prepend=-1, append=-1)
        )
    ):
        batch_bounds = bounds[first : last + 1]
        data = pa.py_buffer(
            decode(token_stream, batch_bounds[0], batch_bounds[-1]).astype("<u4")
        )
        offsets = pa.py_buffer((4 * (batch_bounds - batch_bounds[0])).astype(np.int32))
        ids = pa.Array.from_buffers(pa.binary(), last - first, [None, offsets, data])
        yield pa.record_batch(
            {
                "doc_id": doc_ids[first:last],
                "start": start + batch_bounds[:-1],
                "n_tokens": np.diff(batch_bounds),
                "ids": ids,
            }
        )

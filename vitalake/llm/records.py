"""Token ids in length-delimited binary record files with a separate offset index.

A record is framed as: payload length (8 bytes), masked checksum of those 8
bytes (4), payload, masked checksum of the payload (4), all little-endian. The
payload holds a document's token ids, 2 bytes each for vocabularies up to
65,536 and 4 otherwise. Checksums are CRC-32, rotated and offset so that a
checksum stored inside checked data does not weaken it.

The index is a Parquet table written by Spark with one row per record. A task
that is retried writes a file of another name, and only files named in the
index belong to the data set, so lost executors leave no doubled records.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.staging import text_or_empty
from vitalake.llm.tokens import text_encoder, tokenizer_file
from vitalake.sources.tables import write_table

INDEX_SCHEMA = "doc_id bigint, part int, file string, offset bigint, size bigint, width int, part_start bigint, n_tokens bigint"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join(
        (length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload)))
    )


def unframe(record: bytes) -> bytes:
    """The payload of one framed record; raises ValueError if a length or checksum is off."""
    length, check = struct.unpack_from("<QI", record)
    payload = record[12:-4]
    if check != masked_checksum(record[:8]) or length != len(payload):
        raise ValueError("damaged record length")
    if struct.unpack("<I", record[-4:])[0] != masked_checksum(payload):
        raise ValueError("damaged record payload")
    return payload


def _file_system(uri: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(uri)


def write_records(docs: DataFrame, folder: str, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Writes the documents' token ids in ascending ``doc_id`` order; returns the index.

    ``folder`` must be visible to all executors. Null text counts as empty, so
    every row gets a record of at least the end id. Rows without an id come
    first; repeated ids follow each other. The index (``<folder>/index``) gives
    each record's file, offset and size, and ``start``, the number of ids in
    all records before it. An empty table gives an empty index.
    """
    path = tokenizer or tokenizer_file()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(path)
        part = TaskContext.get().partitionId()
        fs, base = _file_system(f"{folder}/data")
        fs.create_dir(base)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        offset = start = 0
        with fs.open_output_stream(f"{base}/{name}") as out:
            for batch in batches:
                rows = []
                for doc_id, ids in zip(batch["doc_id"], encoder.encode_all(batch["text"])):
                    ids = np.append(ids, encoder.dtype.type(end_id))
                    record = frame(ids.tobytes())
                    out.write(record)
                    rows.append((doc_id, part, name, offset, len(record), ids.itemsize, start, len(ids)))
                    offset, start = offset + len(record), start + len(ids)
                index = pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX_SCHEMA.split(", ")])
                yield index.astype({"doc_id": "Int64"})

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    parts = write_table(in_order.mapInPandas(write, INDEX_SCHEMA), f"{folder}/index_parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    bases = (
        parts.groupBy("part")
        .agg(F.sum("n_tokens").alias("ids"))
        .select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    )
    index = parts.join(bases, "part").select(
        "doc_id",
        F.concat(F.lit(f"{folder}/data/"), "file").alias("file"),
        "offset",
        "size",
        "width",
        (F.col("base") + F.col("part_start")).alias("start"),
        "n_tokens",
    )
    return write_table(index, f"{folder}/index", cluster_by=["file", "offset"])


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, in its order: its columns and ``ids``.

    ``ids`` holds 4 bytes per token id, little-endian, whatever width the file
    stores. Any subset or order of the index can be read, such as a shuffled
    epoch; neighbours in a file are read in one sweep. Damaged records raise an
    error.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, source = None, None
        for batch in batches:
            found = []
            for file, offset, size, width in zip(*(batch[c] for c in ("file", "offset", "size", "width"))):
                if file != name:
                    if source:
                        source.close()
                    fs, path = _file_system(file)
                    name, source = file, fs.open_input_file(path)
                if source.tell() != offset:
                    source.seek(offset)
                found.append(np.frombuffer(unframe(source.read(size)), f"<u{width}").astype("<u4").tobytes())
            yield batch.assign(ids=found).astype({"doc_id": "Int64"})
        if source:
            source.close()

    schema = ", ".join(f"{n} {t}" for n, t in index.dtypes)
    return index.mapInPandas(read, f"{schema}, ids binary")


def record_digests(records: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of read records; the CRC-32 covers the ids in 4 bytes each."""
    n_tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return records.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))

"""Write a corpus as compressed token id files and read it back.

An output folder contains ``files/*.ids`` and a Parquet ``index`` with each file's name, token count
and global stream offset. Documents never span files. The file layout is little-endian:

    header     magic, alphabet size, number of documents, number of blocks
    documents  for each: id, whether the id is null, number of token ids
    blocks     for each: number of ids, their CRC-32, encoded size in bytes
    checksum   the CRC-32 of everything above
    payloads   the blocks encoded by ``range_coder``
"""

import os
import struct
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, pre_tokenizers

from starmart.llm import range_coder
from starmart.llm.arrays import lengths_to_offsets, run_offsets
from starmart.llm.corpus import doc_id, add_exclusive_prefix_sum, text_or_empty
from starmart.llm.range_coder import Block, CorruptBlockError
from starmart.llm.storage import map_file, materialize, write_file
from starmart.llm.tasks import BATCH_BYTES, Batches, Columns, map_partitions, rebatch
from starmart.llm.words import is_plain_word, split_at_word_boundaries, text_bytes
from starmart.operators.sizing import get_shuffle_partitions

# Files hold roughly one to two times this many ids, which bounds writer and reader memory.
IDS_PER_FILE = 4_000_000
# Each worker caches the token ids of up to this many words, using about 140 MB.
MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32
_WORD_BATCH_SIZE = 256

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)

_MAGIC = b"IDS1"
_HEADER = struct.Struct("<4sIII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("length", "<u4")])
_BLOCK_DTYPE = np.dtype([("length", "<u4"), ("checksum", "<u4"), ("size", "<u4")])


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    file_ids: int = IDS_PER_FILE,
) -> DataFrame:
    """Tokenize the documents and write their token ids to a new folder, ordered by ``doc_id``.

    ``tokenizer_file`` defines a byte-level BPE tokenizer for the ``tokenizers`` library. No special
    tokens are added, and special token strings in the input are encoded as ordinary text.
    ``end_id`` is appended to each document. Returns the file index.

    A null or empty text encodes to just ``end_id``. Null ids sort first, rows with the same id are
    ordered by text, and duplicate rows are preserved. Empty input produces an empty index.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    partitioned_df = docs.select(doc_id(), text_or_empty()).repartitionByRange("doc_id")
    sanitized_df = partitioned_df.withColumn("text", make_valid_utf8("text"))
    sorted_df = sanitized_df.sortWithinPartitions("doc_id", "text")
    write = partial(
        _write_partition,
        description=tokenizer_json,
        folder=folder,
        end_id=end_id,
        file_ids=file_ids,
    )
    schema = "slice int, number int, name string, n_documents long, n_tokens long, n_bytes long"
    files_df = materialize(map_partitions(sorted_df, write, schema))
    index_df = add_exclusive_prefix_sum(
        files_df, col("n_tokens"), "start", ["slice", "number"]
    )
    return materialize(index_df.drop("slice", "number"), f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the token files in a folder, verifying each block's checksum.

    Returns one row per document: ``doc_id``, its ``start`` offset in the global stream,
    ``n_tokens`` and the ``ids`` as little-endian unsigned 32-bit integers, including the end id.
    """
    index_df = spark.read.parquet(f"{folder}/index").select("name", "start")
    n_partitions = max(min(index_df.count(), get_shuffle_partitions(index_df)), 1)
    return map_partitions(
        index_df.repartitionByRange(n_partitions, "start"),
        partial(_read_files, folder=folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def serialize(doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray) -> bytes:
    """Serialize documents to the token file format."""
    alphabet_size = int(token_ids.max(initial=0)) + 1
    blocks = range_coder.encode(token_ids, alphabet_size)
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    documents = np.rec.fromarrays(
        [doc_ids.fill_null(0).to_numpy(), null_mask, lengths], _DOCUMENT_DTYPE
    )
    block_table = np.array(
        [(b.length, b.checksum, len(b.payload)) for b in blocks], _BLOCK_DTYPE
    )
    metadata = _HEADER.pack(_MAGIC, alphabet_size, len(documents), len(blocks))
    metadata += documents.tobytes() + block_table.tobytes()
    return b"".join(
        [
            metadata,
            zlib.crc32(metadata).to_bytes(4, "little"),
            *(b.payload for b in blocks),
        ]
    )


def deserialize(content: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Parse a token file into document ids, document lengths and concatenated token ids."""
    if len(content) < _HEADER.size or not content.startswith(_MAGIC):
        raise CorruptBlockError("this is not a file of token ids")
    _, alphabet_size, n_documents, n_blocks = _HEADER.unpack_from(content)
    block_table_offset = _HEADER.size + n_documents * _DOCUMENT_DTYPE.itemsize
    metadata_end = block_table_offset + n_blocks * _BLOCK_DTYPE.itemsize
    if content[metadata_end : metadata_end + 4] != zlib.crc32(
        content[:metadata_end]
    ).to_bytes(4, "little"):
        raise CorruptBlockError("the head of the file does not match its checksum")
    documents = np.frombuffer(content, _DOCUMENT_DTYPE, n_documents, _HEADER.size)
    block_table = np.frombuffer(content, _BLOCK_DTYPE, n_blocks, block_table_offset)
    payload_offsets = metadata_end + 4 + lengths_to_offsets(block_table["size"])
    blocks = [
        Block(length, checksum, content[start : start + size])
        for (length, checksum, size), start in zip(
            block_table.tolist(), payload_offsets
        )
    ]
    doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["is_null"].copy())
    return (
        doc_ids,
        documents["length"].astype(np.int64),
        range_coder.decode(blocks, alphabet_size),
    )


class _WordTokenizer:
    """Tokenizes each distinct word once per batch, caching results until the cache is full."""

    def __init__(self, description: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(description)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and not pre_tokenizer.add_prefix_space
        )
        if tokenizer.normalizer or not (
            is_plain_byte_level and pre_tokenizer.use_regex
        ):
            raise ValueError(
                "the tokenizer must be byte-level and leave its input unchanged"
            )
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._merge = tokenizer.model.tokenize
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        words, offsets = split_at_word_boundaries(texts)
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(
            map(self._known.get, distinct_words), object, len(distinct_words)
        )
        cache_misses = np.flatnonzero(~encoded.astype(bool))
        is_plain = is_plain_word(words.dictionary.take(cache_misses))
        for indices, tokenize in (
            (cache_misses[is_plain], self._merged),
            (cache_misses[~is_plain], self._split_and_merged),
        ):
            for start in range(0, len(indices), _WORD_BATCH_SIZE):
                batch_indices = indices[start : start + _WORD_BATCH_SIZE]
                encoded[batch_indices] = self._learn(
                    distinct_words[batch_indices].tolist(), tokenize
                )
        data, byte_offsets = text_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return data.view(np.uint32), byte_offsets[offsets] // 4

    def _learn(self, words: list[bytes], tokenize: Callable) -> np.ndarray:
        """Return each word's token ids as bytes, caching the results for short words.

        ``tokenize`` must return the concatenated token ids and the token count of each word.
        """
        token_ids, counts = tokenize(words)
        data = array("I", token_ids).tobytes()
        byte_offsets = [4 * end for end in accumulate(counts, initial=0)]
        encoded = [data[start:end] for start, end in pairwise(byte_offsets)]
        cacheable = [
            pair
            for pair in zip(words, encoded)
            if len(pair[0]) <= _MAX_CACHED_WORD_LENGTH
        ]
        self._known.update(cacheable[: MAX_CACHED_WORDS - len(self._known)])
        return np.fromiter(encoded, object, len(encoded))

    def _merged(self, words: list[bytes]) -> tuple[list[int], Iterator[int]]:
        """Apply BPE directly to plain words, which need no pre-tokenization. This is twice as fast."""
        byte_level_words = charmap_decode(b"\0".join(words), None, _BYTE_TO_UNICODE)[
            0
        ].split(_BYTE_TO_UNICODE[0])
        tokens = list(map(self._merge, byte_level_words))
        return [token.id for word_tokens in tokens for token in word_tokens], map(
            len, tokens
        )

    def _split_and_merged(self, words: list[bytes]) -> tuple[list[int], Iterator[int]]:
        texts = [word.decode() for word in words]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        token_ids = [encoding.ids for encoding in encodings]
        return list(chain.from_iterable(token_ids)), map(len, token_ids)


@lru_cache(maxsize=1)
def _word_tokenizer(description: str) -> _WordTokenizer:
    return _WordTokenizer(description)


def _write_partition(
    batches: Batches, description: Broadcast, folder: str, end_id: int, file_ids: int
) -> Iterator[Columns]:
    for file_number, file_batches in enumerate(
        _iter_file_batches(batches, description.value, end_id, file_ids)
    ):
        doc_ids, lengths, token_ids = zip(*file_batches)
        lengths = np.concatenate(lengths)
        content = serialize(
            pa.concat_arrays(doc_ids), lengths, np.concatenate(token_ids)
        )
        yield {
            "slice": [TaskContext.get().partitionId()],
            "number": [file_number],
            "name": [write_file(f"{folder}/files", ".ids", content)],
            "n_documents": [len(lengths)],
            "n_tokens": [lengths.sum()],
            "n_bytes": [len(content)],
        }


def _iter_file_batches(
    batches: Batches, description: str, end_id: int, file_ids: int
) -> Iterator[list[tuple]]:
    """Yield each output file's batches as a list of (document ids, lengths, token ids).

    The range coder is inefficient on few blocks, so only the older half of a full buffer is
    flushed. This avoids leaving a small file at the end of a partition.
    """
    buffer = []
    for batch in rebatch(batches):
        if sum(len(token_ids) for _, _, token_ids in buffer) >= 2 * file_ids:
            midpoint = (len(buffer) + 1) // 2
            yield buffer[:midpoint]
            buffer = buffer[midpoint:]
        token_ids, offsets = _word_tokenizer(description).encode(batch["text"])
        buffer.append(
            (
                batch["doc_id"],
                np.diff(offsets) + 1,
                np.insert(token_ids, offsets[1:], end_id),
            )
        )
    if buffer:
        yield buffer


def _read_files(batches: Batches, folder: str) -> Iterator[Columns]:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        doc_ids, lengths, token_ids = deserialize(
            map_file(f"{folder}/files", file["name"]).to_pybytes()
        )
        offsets = lengths_to_offsets(lengths)
        split_points = run_offsets(4 * offsets[:-1] // BATCH_BYTES)
        for batch_start, batch_end in zip(split_points, split_points[1:]):
            bounds = offsets[batch_start : batch_end + 1]
            yield {
                "doc_id": doc_ids[batch_start:batch_end],
                "start": file["start"] + bounds[:-1],
                "n_tokens": lengths[batch_start:batch_end],
                "ids": [
                    token_ids[start:end].tobytes()
                    for start, end in zip(bounds, bounds[1:])
                ],
            }

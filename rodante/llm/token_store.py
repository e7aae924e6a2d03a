"""Store a corpus as a single stream of token ids, in shards that support random access.

A store is a directory containing `shards/*.dac` and the Parquet table `manifest`, which records each
shard's offset in the stream. Documents never span shards. A shard file contains the magic bytes
`RODADAC1`, the section count and lengths (little-endian 64-bit), then the sections, each padded to
8 bytes: document ids, their null mask, document token offsets, and the `AddressableCodes` sections.

Every task attempt writes shards under unique names, and Spark commits only one attempt's manifest
rows. Orphaned files from a lost executor are therefore never read.
"""

import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from tokenizers import Tokenizer

from rodante.llm.arrays import (
    as_list,
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    run_offsets,
)
from rodante.llm.chunk_cache import TOKEN_DTYPE, ChunkCache
from rodante.llm.dac import AddressableCodes
from rodante.llm.tasks import (
    SLICE_BYTES,
    Batches,
    to_record_batch,
    map_batches,
    iter_slices,
    whole_text,
    write_temp_table,
)
from rodante.llm.words import Words
from rodante.operators.lookup import lookup
from rodante.operators.ordered import OrderedGroups, running_total
from rodante.settings import get_shuffle_partitions
from rodante.sources.files import Location

_MAGIC = b"RODADAC1"
_POSITIONS_PER_CHUNK = 1 << 20
_WORDS_PER_CALL = 256
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?"()#$%&*'))

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "number": pa.int32(),
        "file": pa.string(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)
_TOKEN_SCHEMA = pa.schema({"position": pa.int64(), "token_id": pa.int64()})


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and where punctuation follows a letter. Return the pieces and per-text offsets."""
    words = Words.between_spaces(texts)
    data, offsets = flatten_bytes(words.spellings)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _IS_LETTER.take(data[:-1]) & _IS_PUNCTUATION.take(data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), boundaries.searchsorted(offsets[words.first])


class TextEncoder:
    """Encode texts using a `tokenizers` tokenizer file, appending `end_id` to each.

    Set `by_word` if the tokenizer discards whitespace and its tokens never span whitespace or a
    letter-to-punctuation boundary. Each distinct word is then tokenized only once, which produces
    the same ids many times faster.
    """

    def __init__(
        self,
        tokenizer_file: str,
        end_id: int,
        by_word: bool = False,
        cache_bytes: int = 128 << 20,
    ):
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._by_word = by_word
        self._cache = ChunkCache(cache_bytes)

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        ids, sizes = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [word.decode() for word in words[start : start + _WORDS_PER_CALL]]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            sizes += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return as_list(
            binary_array(
                np.array(ids, TOKEN_DTYPE),
                sizes_to_offsets(sizes) * TOKEN_DTYPE.itemsize,
            )
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        if self._by_word:
            ids, offsets = self._cache.token_ids(*_pieces(texts), self._packed_ids)
        else:
            ids_per_text = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in as_list(texts)
            ]
            ids = np.fromiter(chain(*ids_per_text), TOKEN_DTYPE)
            offsets = sizes_to_offsets(list(map(len, ids_per_text)))
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class Shard:
    """Tokens for a group of documents. Document `doc_ids[i]` spans `offsets[i] .. offsets[i + 1]`."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: AddressableCodes

    def write(self, path: str) -> None:
        ids = self.doc_ids.fill_null(0).to_numpy().astype("<i8")
        null_mask = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        sections = [ids, null_mask, self.offsets.astype("<i8"), *self.tokens.sections()]
        file_system, file_path = _resolve_file_system(path)
        file_system.create_dir(file_path.rpartition("/")[0])
        with file_system.open_output_stream(file_path) as out:
            out.write(
                _MAGIC
                + np.array(
                    [len(sections), *(section.nbytes for section in sections)], "<i8"
                ).tobytes()
            )
            for section in sections:
                out.write(section.tobytes() + bytes(-section.nbytes % 8))

    @classmethod
    def open(cls, path: str) -> "Shard":
        """Open a shard. Local files are memory-mapped, so only the accessed pages are read."""
        file_system, file_path = _resolve_file_system(path)
        with file_system.open_input_file(file_path) as source:
            content = np.frombuffer(source.read_buffer(), np.uint8)
        if content[:8].tobytes() != _MAGIC:
            raise ValueError(f"{path} is no token shard")
        header_end = 16 + 8 * int(content[8:16].view("<i8")[0])
        lengths = content[16:header_end].view("<i8")
        starts = header_end + sizes_to_offsets(lengths + -lengths % 8)
        if starts[-1] != len(content):
            raise ValueError(f"{path} has {len(content)} bytes instead of {starts[-1]}")
        ids, null_mask, offsets, *token_sections = (
            content[start : start + length] for start, length in zip(starts, lengths)
        )
        doc_ids = pa.array(ids.view("<i8"), mask=null_mask.view(bool))
        return cls(
            doc_ids, offsets.view("<i8"), AddressableCodes.from_sections(token_sections)
        )


def _fill_shards(
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], shard_tokens: int
) -> Iterator[Shard]:
    def build_shard(batches: list) -> Shard:
        doc_ids, ids, sizes = zip(*batches)
        offsets = sizes_to_offsets(np.concatenate(sizes))
        return Shard(
            pa.concat_arrays(doc_ids), offsets, AddressableCodes.of(np.concatenate(ids))
        )

    buffer, buffered_tokens = [], 0
    for doc_ids, ids, sizes in encoded:
        # Copy the document ids, because a slice would keep its whole batch of texts in memory.
        buffer.append((pa.concat_arrays([doc_ids]), ids, sizes))
        buffered_tokens += len(ids)
        if buffered_tokens >= shard_tokens:
            yield build_shard(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield build_shard(buffer)


class TokenStore:
    """A token store in `folder`, which Arrow must be able to access from every executor (shared mount, HDFS, S3 or GCS)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder).qualified()

    def write(
        self, docs: DataFrame, encoder: TextEncoder, shard_tokens: int = 1 << 21
    ) -> "TokenStore":
        """Tokenize and write each `text` in ascending `doc_id` order. Raise `FileExistsError` if the store exists.

        A null or empty text produces only the end id. Null ids sort first. Rows with duplicate ids
        are all stored, ordered by a hash of their text. A shard is flushed once it reaches
        `shard_tokens`; documents are not split, so it may exceed that size. Empty input produces a
        store with no shards. Other columns are ignored.
        """
        folder = self.folder
        broadcast_encoder = self.spark.sparkContext.broadcast(encoder)
        if Location(self.spark, f"{folder}/manifest").exists():
            raise FileExistsError(f"{folder} already holds a token store")

        def write_shards(batches: Batches) -> Batches:
            partition_id = TaskContext.get().partitionId()
            encoded = (
                (batch["doc_id"][rows], *broadcast_encoder.value(batch["text"][rows]))
                for batch in batches
                for rows in iter_slices(
                    batch["text"], min(2 * SLICE_BYTES, shard_tokens)
                )
            )
            for shard_index, shard in enumerate(_fill_shards(encoded, shard_tokens)):
                file = f"shards/{partition_id:06d}-{shard_index:05d}-{uuid.uuid4().hex}.dac"
                shard.write(f"{folder}/{file}")
                yield to_record_batch(
                    [(partition_id, shard_index, file, len(shard.tokens))],
                    _SHARD_SCHEMA,
                )

        texts = docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
        sort_keys = ["doc_id", xxhash64("text")]
        sorted_texts = texts.repartitionByRange(
            get_shuffle_partitions(self.spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        shards = write_temp_table(
            map_batches(sorted_texts, write_shards, _SHARD_SCHEMA), "shards"
        )
        ordered_shards = OrderedGroups.of(shards, [], ["part", "number"])
        with_offsets = ordered_shards.with_columns(
            end=running_total(col("n_tokens"))
        ).frame
        with_offsets.selectExpr(
            "file", "`end` - n_tokens AS start", "n_tokens"
        ).write.parquet(f"{folder}/manifest")
        return self

    def manifest(self) -> DataFrame:
        """Return the `file`, `start` and `n_tokens` of each shard."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode every shard to `doc_id`, `start`, `n_tokens`, `ids_crc32` and, optionally, `token_ids`.

        The checksum covers a document's token ids as little-endian unsigned 32-bit integers.
        """
        folder = self.folder
        schema = (
            _DOCUMENT_SCHEMA.append(pa.field("token_ids", pa.list_(pa.int64())))
            if with_ids
            else _DOCUMENT_SCHEMA
        )

        def decode_shards(batches: Batches) -> Batches:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                shard = Shard.open(f"{folder}/{entry['file']}")
                ids = shard.tokens.to_array()
                checksums = [
                    zlib.crc32(ids[start:end])
                    for start, end in pairwise(shard.offsets.tolist())
                ]
                columns = [
                    shard.doc_ids,
                    entry["start"] + shard.offsets[:-1],
                    np.diff(shard.offsets),
                    checksums,
                ]
                if with_ids:
                    columns.append(list_array(ids.astype(np.int64), shard.offsets))
                yield pa.record_batch(columns, schema=schema)

        return map_batches(
            self.manifest().repartition(get_shuffle_partitions(self.spark), "file"),
            decode_shards,
            schema,
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up tokens by random access, returning `position` and `token_id` for each row with an in-range `position`."""
        folder = self.folder

        def fetch_tokens(batches: Batches) -> Batches:
            for batch in batches:
                shard_starts = batch["start"].to_numpy()
                batch_positions = batch["position"].to_numpy()
                for low, high in pairwise(run_offsets(shard_starts)):
                    tokens = Shard.open(f"{folder}/{batch['file'][low].as_py()}").tokens
                    token_ids = tokens.take(
                        batch_positions[low:high] - shard_starts[low]
                    ).astype(np.int64)
                    yield pa.record_batch(
                        [batch_positions[low:high], token_ids], schema=_TOKEN_SCHEMA
                    )

        div_by_chunk_size = f"div {_POSITIONS_PER_CHUNK}"
        chunk_ids = expr(
            f"explode(sequence(start {div_by_chunk_size}, (start + n_tokens - 1) {div_by_chunk_size}))"
        )
        requested = positions.selectExpr(
            "CAST(position AS long) AS position",
            f"position {div_by_chunk_size} AS stretch",
        )
        candidates = lookup(
            requested,
            self.manifest().withColumn("stretch", chunk_ids),
            ["stretch"],
            "inner",
        )
        in_range = candidates.where("position >= start AND position < start + n_tokens")
        return map_batches(
            in_range.select("file", "start", "position").sortWithinPartitions("start"),
            fetch_tokens,
            _TOKEN_SCHEMA,
        )

"""Write flat token files and count the tokens per document without an index.

A token file contains only little-endian token ids, with an end-of-document id after each document.
To count tokens, files are split into blocks at fixed offsets and each block is scanned for that id
independently. A document that began in an earlier block starts after the last separator preceding
the current block, which is found with a running maximum over one row per block.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.llm.files import list_files, read_range, write_files
from feedgauge.llm.scratch import keep

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Longer whitespace or non-whitespace runs are encoded in chunks to avoid a stack overflow in the pre-tokenizer.
MAX_RUN_CHARS = 20_000

_BLOCKS_PER_TASK = 16


class TokenFormat(NamedTuple):
    """Token file format: the end-of-document id and the NumPy dtype of a token."""

    separator: int
    dtype: str = "<u2"


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary. The end-of-document id is the maximum rank plus one, so no text encodes to it."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a ``.tiktoken`` rank file, defaulting to :data:`VOCABULARY_FILE` in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    @property
    def format(self) -> TokenFormat:
        """The token format with the narrowest dtype that fits every id."""
        separator = max(self.ranks.values()) + 1
        return TokenFormat(separator, "<u2" if separator < 2**16 else "<u4")


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    file_bytes: int = 1 << 30,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document's full text into ``.bin`` files in a new folder, without a shuffle.

    Returns each row's location: ``doc_id, path`` and its zero-based ``ordinal`` in that file. A null or
    empty text becomes a document with no tokens. A document never spans files, and only runs longer
    than :data:`MAX_RUN_CHARS` are encoded in chunks. Rows with duplicate or null ids are all
    written, other columns are ignored, and empty input produces no files.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    token_format = vocabulary.format

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        tokenizer = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks.value,
            special_tokens={},
        )
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                tokens = [
                    tokenizer.encode_to_numpy(chunk)
                    for chunk in _split_long_runs(text.as_py() or "")
                ]
                yield doc_id, np.concatenate(
                    [*tokens, [token_format.separator]]
                ).astype(token_format.dtype).tobytes()

    texts = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        F.make_valid_utf8(docs[text_col]).alias("text"),
    )
    manifest = write_files(texts, encode_documents, folder, ".bin", file_bytes)
    return manifest.select(
        "path", F.posexplode("ids").alias("ordinal", "doc_id")
    ).select("doc_id", "path", "ordinal")


def scan_token_files(
    spark: SparkSession,
    folder: str,
    token_format: TokenFormat,
    *,
    block_tokens: int = 1 << 22,
    pattern: str = "*.bin",
) -> DataFrame:
    """Return one row per document in the token files in ``folder``, for files and documents of any size.

    The columns are ``path``, ``ordinal`` (zero-based within the file), ``start`` (in tokens), ``n_tokens``
    (excluding the separator) and ``terminated``. Two consecutive separators delimit an empty document.
    Any data after a file's last separator, even a partial token, is reported as an unterminated
    document. Empty files and folders produce no rows.
    """
    token_bytes = np.dtype(token_format.dtype).itemsize

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                count = min(
                    block_tokens, block["length"] // token_bytes - block["offset"]
                )
                tokens = np.frombuffer(
                    read_range(
                        block["path"],
                        block["offset"] * token_bytes,
                        count * token_bytes,
                    ),
                    token_format.dtype,
                )
                ends = (
                    np.flatnonzero(tokens == token_format.separator) + block["offset"]
                )
                yield batch[i : i + 1].append_column(
                    "ends", pa.array([ends], pa.list_(pa.int64()))
                )

    files = list_files(spark, folder, pattern).filter("length > 0")
    offsets = F.sequence(
        F.lit(0), F.expr(f"(length - 1) div {token_bytes}"), F.lit(block_tokens)
    )
    blocks = files.select("path", "length", F.explode(offsets).alias("offset"))
    n_partitions = max(
        blocks.count() // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    schema = "path string, length long, offset long, ends array<long>"
    scanned = blocks.repartition(n_partitions).mapInArrow(find_separators, schema)
    return _assemble_documents(
        keep(
            scanned.withColumns({"count": F.size("ends"), "last": F.array_max("ends")})
        ),
        token_bytes,
    )


def _assemble_documents(blocks: DataFrame, token_bytes: int) -> DataFrame:
    """Convert the per-block separator offsets in ``ends`` into one row per document."""
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_stats = blocks.select(
        "path",
        "offset",
        F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last").over(preceding_window), F.lit(-1)).alias(
            "separator_before"
        ),
    )
    ends = F.col("ends")
    prev_ends = F.slice(
        F.array_prepend(ends, F.col("separator_before")), 1, F.col("count")
    )
    spans = F.zip_with(
        prev_ends,
        ends,
        lambda prev_end, end: F.struct((prev_end + 1).alias("start"), end.alias("end")),
    )
    terminated = (
        blocks.hint("merge")
        .join(preceding_stats, ["path", "offset"])
        .select("path", "documents_before", F.posexplode(spans).alias("place", "span"))
        .select(
            "path",
            (F.col("documents_before") + F.col("place")).alias("ordinal"),
            "span.*",
            F.lit(True),
        )
    )
    unterminated = (
        blocks.groupBy("path", "length")
        .agg(
            F.sum("count").alias("ordinal"),
            F.coalesce(F.max("last") + 1, F.lit(0)).alias("start"),
        )
        .filter(F.col("start") * token_bytes < F.col("length"))
        .select(
            "path",
            "ordinal",
            "start",
            F.expr(f"length div {token_bytes}"),
            F.lit(False),
        )
    )
    documents = terminated.union(unterminated).toDF(
        "path", "ordinal", "start", "end", "terminated"
    )
    return documents.select(
        "path",
        "ordinal",
        "start",
        (F.col("end") - F.col("start")).alias("n_tokens"),
        "terminated",
    )


def _split_long_runs(text: str) -> list[str]:
    if len(text) <= MAX_RUN_CHARS:
        return [text]
    long_runs = re.finditer(
        rf"(?<!\s)\s{{{MAX_RUN_CHARS},}}|(?<!\S)\S{{{MAX_RUN_CHARS},}}", text
    )
    split_points = [
        pos
        for run in long_runs
        for pos in range(run.start() + MAX_RUN_CHARS, run.end(), MAX_RUN_CHARS)
    ]
    return [text[start:stop] for start, stop in pairwise([0, *split_points, len(text)])]

"""Tests that scanning token files recovers the written documents regardless of block boundaries."""

from pathlib import Path

import numpy as np
import pytest
import tiktoken

from feedgauge.llm.jobs import token_counts
from feedgauge.llm.token_files import (
    SPLIT_PATTERN,
    TokenFormat,
    Vocabulary,
    scan_token_files,
    write_token_files,
)
from tests.llm.corpus import collect_by_id, make_dataframe, generate_text, write

SCHEMA = "doc_id long, text string"
BYTE_VOCABULARY = Vocabulary({bytes([value]): value for value in range(256)})


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u4", 7), ("<u2", 10_000)]
)
def test_documents_are_reassembled_across_blocks(spark, tmp_path, dtype, block_tokens):
    token_dir = tmp_path / "odd name %20"
    token_dir.mkdir()
    lengths = [0, 6, 0, 0, 100, 1, 13]
    # The bytes of the separator 0x0100 also occur across the boundary between tokens 0 and 1.
    tokens = [
        token
        for length in lengths
        for token in [*(i % 2 for i in range(length)), 0x0100]
    ]
    (token_dir / "closed.bin").write_bytes(np.array(tokens, dtype).tobytes())
    (token_dir / "open.bin").write_bytes(np.array([5] * 20, dtype).tobytes())
    (token_dir / "cut.bin").write_bytes(np.array([5, 0x0100], dtype).tobytes() + b"\0")
    (token_dir / "empty.bin").touch()
    (token_dir / "notes.txt").write_text("not tokens")

    actual = scan_token_files(
        spark, str(token_dir), TokenFormat(0x0100, dtype), block_tokens=block_tokens
    ).collect()
    complete_file_rows = [
        ("closed.bin", ordinal, sum(lengths[:ordinal]) + ordinal, n, True)
        for ordinal, n in enumerate(lengths)
    ]
    truncated_file_rows = [
        ("cut.bin", 0, 0, 1, True),
        ("cut.bin", 1, 2, 0, False),
        ("open.bin", 0, 0, 20, False),
    ]
    assert (
        sorted((Path(row.path).name, *row[1:]) for row in actual)
        == complete_file_rows + truncated_file_rows
    )


def test_texts_round_trip_through_token_files(spark, out_dir):
    rows = [
        (1, "é\0\x01"),
        (2, ""),
        (3, None),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    rows += [(5, generate_text(5, 50_000)), (6, " " * 2_000_000 + "x" * 100_000)]
    written_df = write_token_files(
        make_dataframe(spark, rows, SCHEMA, ["path", "ordinal", "ids"]),
        out_dir,
        BYTE_VOCABULARY,
        file_bytes=8,
    )
    # Simulate an orphaned file left by a failed task.
    Path(out_dir, "part-lost.bin").write_bytes(b"\0\1")
    scanned_df = scan_token_files(
        spark, out_dir, BYTE_VOCABULARY.format, block_tokens=100_000
    )

    def read_document_text(row):
        tokens = np.fromfile(row.path.removeprefix("file:"), "<u2")
        return (
            tokens[row.start : row.start + row.n_tokens]
            .astype(np.uint8)
            .tobytes()
            .decode()
        )

    texts = [
        (row.doc_id, read_document_text(row))
        for row in scanned_df.join(written_df, ["path", "ordinal"], "full").collect()
    ]
    assert sorted(texts, key=repr) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=repr
    )


def test_empty_input_and_empty_directory_return_no_documents(
    spark, out_dir, tmp_path_factory
):
    assert write_token_files(
        make_dataframe(spark, [], SCHEMA), out_dir, BYTE_VOCABULARY
    ).isEmpty()
    for token_dir in (out_dir, str(tmp_path_factory.mktemp("nothing"))):
        assert scan_token_files(spark, token_dir, BYTE_VOCABULARY.format).isEmpty()


def test_job_token_counts_match_tiktoken(spark, tmp_path):
    texts = [
        generate_text(1, 300),
        generate_text(2, 9_000, "ru"),
        "<|endoftext|> is only text",
        "",
    ]
    ranks = Vocabulary.load().ranks
    tokenizer = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    actual = collect_by_id(
        token_counts(spark, write(tmp_path, documents=enumerate(texts)))
    )
    assert actual == {
        doc_id: (doc_id, len(tokenizer.encode_ordinary(text)), True)
        for doc_id, text in enumerate(texts)
    }

import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from dimlake.errors import DimlakeError
from dimlake.llm.token_files import TokenFormat, count_tokens, write_token_files
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.results import assert_rows


def reference_token_counts(file_name, token_ids, separator):
    start = 0
    for doc_index, end in enumerate(
        [pos for pos, token in enumerate(token_ids) if token == separator]
    ):
        yield file_name, doc_index, start, end - start, True
        start = end + 1
    if start < len(token_ids):
        yield file_name, token_ids.count(separator), start, len(
            token_ids
        ) - start, False


def with_file_name(counts_df):
    return counts_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name", *counts_df.columns[1:]
    )


@pytest.mark.parametrize("width, block_tokens", [(2, 1), (2, 7), (4, 64), (2, 10**6)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, width, block_tokens
):
    rng = random.Random(1)
    token_format = TokenFormat(0x0101, width)
    tokens_by_file = {
        "mixed": [rng.choice([0x0101, 0x0001, 0x0100, 5, 6]) for _ in range(500)],
        "one long document": [5] * 300 + [0x0101],
        "no separator": [5] * 64,
        "only separators": [0x0101] * 15,
        "empty": [],
    }
    token_dir = tmp_path / "100% odd #1"
    token_dir.mkdir()
    for name, token_ids in tokens_by_file.items():
        (token_dir / f"{name}.tokens").write_bytes(
            np.array(token_ids, token_format.dtype).tobytes()
        )
    (token_dir / "torn.tokens").write_bytes(
        np.array([5, 0x0101], token_format.dtype).tobytes() + b"\x05"
    )
    (token_dir / "notes.txt").write_text("no tokens")

    tokens_by_file["torn"] = [5, 0x0101]
    expected = [
        row
        for name, token_ids in tokens_by_file.items()
        for row in reference_token_counts(f"{name}.tokens", token_ids, 0x0101)
    ]
    counts_df = count_tokens(
        spark, str(token_dir), token_format, block_tokens=block_tokens
    )
    assert_rows(with_file_name(counts_df), expected)


def test_edge_case_documents_round_trip_through_token_files(
    spark, documents, folder, word_vocabulary, tokenizer_dir
):
    reference_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    reference_tokenizer.encode_special_tokens = True
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a<|endoftext|>b"), (9, "so " * 10**5)]
    rows += [(9, "twice")] * 2
    token_format = TokenFormat.of(word_vocabulary)
    docs_df = with_conflicting_columns(documents(rows))
    manifest_df = write_token_files(docs_df, folder, word_vocabulary, token_format)

    counts_df = with_file_name(
        count_tokens(spark, folder, token_format, block_tokens=5000)
    )
    joined_rows = counts_df.join(
        manifest_df, ["file_name", "document"], "full"
    ).collect()
    tokens_by_file = {
        file.name: np.fromfile(file, "<u2").tolist() for file in Path(folder).iterdir()
    }
    actual = [
        (row.doc_id, tokens_by_file[row.file_name][row.first_token :][: row.n_tokens])
        for row in joined_rows
    ]
    expected = [
        (doc_id, reference_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    with pytest.raises(DimlakeError, match="not empty"):
        write_token_files(docs_df, folder, word_vocabulary, token_format)


def test_empty_input_produces_no_files_or_counts(
    spark, documents, folder, word_vocabulary
):
    token_format = TokenFormat.of(word_vocabulary)
    assert (
        write_token_files(documents([]), folder, word_vocabulary, token_format).count()
        == 0
    )
    assert count_tokens(spark, folder, token_format).count() == 0

import os
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from rollbook.llm import simple8b, token_files, tokenizing
from rollbook.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import ODD_ROWS, make_documents, random_text

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)


def tokenizer_file(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizers")
    return Path(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None, database=None, derandomize=True)
@given(RUNS, st.data())
def test_codec_round_trips_arbitrary_values_and_slices(runs, data):
    rng = random.Random(len(runs))
    values = np.array(
        [rng.getrandbits(bits) for bits, count in runs for _ in range(count)], np.uint64
    )
    stream = np.append(simple8b.encode(values), np.uint64(42))
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert simple8b.decode(stream).tolist() == values.tolist()
    assert simple8b.decode(stream, start, stop).tolist() == values[start:stop].tolist()
    assert simple8b.skip_stream(stream).tolist() == [42]


def test_encoded_words_match_documented_layout():
    values = [*[0] * 240, *[1] * 60, 1, 2, 3, 2**14, 2**63 + 5]
    words = [
        0,
        2 << 60 | 2**60 - 1,
        12 << 60 | 2**14 << 45 | 3 << 30 | 2 << 15 | 1,
        15 << 60 | 5,
        1 << 60 | 8,
    ]
    assert simple8b.encode(np.array(values, np.uint64)).tolist() == [
        len(values),
        0,
        len(words),
        *words,
    ]


@pytest.mark.parametrize("remembered_bytes", [0, 1 << 20])
def test_word_cache_does_not_change_token_ids(remembered_bytes):
    tokenizer_json = tokenizer_file("byte_bpe_50k.json").read_text("utf-8")
    whitespace = [
        character for character in map(chr, range(0x3001)) if character.isspace()
    ]
    non_whitespace = [
        "a",
        "é",
        "à",
        "ж",
        "語",
        "😀",
        "7",
        "'",
        "s",
        "'ll",
        "!",
        "\0",
        "\u200b",
    ]
    fragments = [*whitespace, *[" ", "\n"] * 12, *non_whitespace * 2]
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokenizing.WordEncoder(tokenizer_json)
    with mock.patch.object(tokenizing, "_REMEMBERED_BYTES", remembered_bytes):
        for batch_size in (1, 1, 3000, 3000):
            texts = [
                "".join(rng.choices([*fragments, "<|endoftext|>"], k=i % 20))
                for i in range(batch_size)
            ]
            token_ids = encoder.encode(pa.array(texts))
            expected = [
                encoding.ids
                for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
            ]
            assert [
                part.tolist()
                for part in np.split(token_ids.values, token_ids.bounds[1:-1])
            ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_documents_round_trip_in_order_across_multiple_files(
    spark, out_dir, as_if_large, name
):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), 60)]
    rows = [(doc_id, random_text(rng, rng.randrange(200))) for doc_id in doc_ids]
    rows += [(600, random_text(rng, 30_000)), *ODD_ROWS]
    write_token_files(
        make_documents(spark, rows),
        out_dir,
        str(tokenizer_file(name)),
        end_id=7,
        file_tokens=3000,
    )
    assert len(list(Path(out_dir).glob("*.s8b"))) > 5

    actual = read_token_files(spark, out_dir).orderBy("start").collect()
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 7))
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in actual
    ) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )


def test_reader_ignores_failed_task_output_and_detects_corruption(spark, out_dir):
    write_partition = token_files._write_partition

    def fail_on_first_attempt(*args):
        yield from write_partition(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    with mock.patch.object(token_files, "_write_partition", fail_on_first_attempt):
        write_token_files(
            make_documents(spark, [(1, "a"), (2, "b")]),
            out_dir,
            str(tokenizer_file("byte_bpe_50k.json")),
        )
    written_files = list(Path(out_dir).glob("*.s8b"))
    assert len(written_files) == 2 * spark.read.parquet(f"{out_dir}/index").count()
    assert sorted(row[:3] for row in read_token_files(spark, out_dir).collect()) == [
        (1, 0, 2),
        (2, 2, 2),
    ]

    for file in written_files:
        file.write_bytes(file.read_bytes()[:-8])
    with pytest.raises(Exception, match="differs from its checksum"):
        read_token_files(spark, out_dir).collect()


def test_empty_input_writes_empty_index(spark, out_dir):
    write_token_files(
        make_documents(spark, []), out_dir, str(tokenizer_file("byte_bpe_50k.json"))
    )
    assert read_token_files(spark, out_dir).collect() == []

"""Power-of-two sequences: nothing lost, nothing padded, and the tokenizer's own ids."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from retailstar.llm import packing

# Made up: odd and long texts, and two rows that are the same.
TEXTS = [
    None,
    "",
    "One.",
    " \n\t  x  ",
    "é ü ß 漢字 😀 <|endoftext|>",
    "x" * 50_000,
    " " * 20_000,
    "The cat's 12 kittens, aren't they? " * 3_000,
    "Twice.",
    "Twice.",
]


@pytest.fixture(scope="module")
def sequences(spark):
    data = [(min(i, 8), text, 1, "s") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(data, "doc_id long, text string, tokens int, ids string").repartition(3)
    return packing.pack(docs, packing.load_byte_vocabulary())


def test_sequences_hold_the_tokenizers_ids_once_each(sequences):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = sequences.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for i, text in enumerate(TEXTS[:8]):
        pieces = sorted((row for row in rows if row.doc_id == i), key=lambda row: row.start)
        ids = np.concatenate([np.frombuffer(row.ids, "<u4") for row in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [row.start for row in pieces] == np.cumsum([0] + [row.length for row in pieces])[:-1].tolist()
        assert {row.doc_tokens for row in pieces} == {len(ids)}
        lengths = [row.length for row in pieces]
        smaller = [length for length in lengths if length < 1024]
        assert lengths == sorted(lengths, reverse=True) and len(set(smaller)) == len(smaller)
        assert all(length & (length - 1) == 0 for length in lengths)
    twice = [row for row in rows if row.doc_id == 8]
    assert sum(row.length for row in twice) == 2 * twice[0].doc_tokens


def test_a_bucket_holds_sequences_of_one_length(spark, sequences, work):
    packing.write_buckets(sequences, f"{work}/buckets")
    stored = spark.read.parquet(f"{work}/buckets")
    assert stored.count() == sequences.count()
    assert stored.filter("octet_length(ids) != 4 * length").isEmpty()


def test_an_empty_table_gives_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, packing.load_byte_vocabulary()).count() == 0


def test_lengths_are_powers_of_two(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(docs, packing.load_byte_vocabulary(), 1000)

import zlib
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlens.llm import shards
from marketlens.llm.feistel import Permutation
from marketlens.llm.shards import ShardLayout, TokenShards, write_shards
from marketlens.llm.token_counts import count_tokens
from marketlens.llm.vocabulary import Vocabulary
from tests.llm.support import collect_by_id, frame, generate_words

BYTE_LEVEL = Vocabulary.read("byte_bpe_50k.json")
RANKS = Vocabulary.read("byte_bpe_50k.tiktoken")
REFERENCE_TOKENIZER = Tokenizer.from_buffer(BYTE_LEVEL.content)
ENCODERS = BYTE_LEVEL.encoder(), RANKS.encoder()
SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "\u180e",
    "\u200b",
    "\ufeff",
]
FRAGMENTS = [
    *SPACES,
    *[" ", "\n"] * 9,
    "the",
    "É",
    "'s",
    "'",
    "12",
    "...",
    "你好",
    "🙂",
    "<|endoftext|>",
]


def encode_with_reference(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(database=None, deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_chunked_encoding_matches_full_text_encoding(text):
    json_ids, tiktoken_ids = (
        np.frombuffer(encoder.encode(text), "<u2").tolist() for encoder in ENCODERS
    )
    assert json_ids == encode_with_reference(text)
    assert (
        ENCODERS[1].end_id not in tiktoken_ids
        if "<|" in text
        else tiktoken_ids == json_ids
    )


def test_token_counts_match_reference_and_only_uncached_texts_are_encoded(
    spark, tmp_path
):
    long_text = " ".join(generate_words(Random(0), 60_000))
    texts = [None, "", "Ça va?", "Ça va?", "a <|endoftext|>  b\n", long_text]
    docs = list(enumerate(texts))
    first_df = count_tokens(
        frame(spark, [*docs, docs[2], (None, "no id")]), BYTE_LEVEL, str(tmp_path)
    )
    expected = {
        doc_id: (len((text or "").encode()), len(encode_with_reference(text)), False)
        for doc_id, text in docs
    }
    assert collect_by_id(first_df, "n_bytes", "n_tokens", "cached") == expected
    assert spark.read.parquet(str(tmp_path)).count() == 4

    second_df = count_tokens(
        frame(spark, [(7, long_text), (8, "new text")]), BYTE_LEVEL, str(tmp_path)
    )
    assert collect_by_id(second_df, "n_tokens", "cached") == {
        7: (expected[5][1], True),
        8: (2, False),
    }
    assert spark.read.parquet(str(tmp_path)).count() == 5


def test_shared_cache_is_keyed_by_tokenizer(spark, tmp_path):
    text = "  Tokenisation   DIFFERS, naïvely </s> 12345"
    word_vocab = Vocabulary.read("word_bpe_49k.json")
    sentencepiece_vocab = Vocabulary.read("piece_bpe_32k.model")
    expected = {
        word_vocab: len(
            Tokenizer.from_buffer(word_vocab.content).encode(
                text, add_special_tokens=False
            )
        ),
        sentencepiece_vocab: len(
            SentencePieceProcessor(model_proto=sentencepiece_vocab.content).encode(text)
        ),
    }
    for vocabulary, count in expected.items():
        result_df = count_tokens(frame(spark, [(1, text)]), vocabulary, str(tmp_path))
        assert collect_by_id(result_df, "n_tokens", "cached") == {1: (count, False)}


LAYOUT = ShardLayout(sequence_length=64, sequences_per_shard=50, key="test")
_random = Random(1)
DOCS = [
    (doc_id, " ".join(generate_words(_random, _random.randint(1, 40))))
    for doc_id in range(300)
]
DOCS += [
    (300, " ".join(generate_words(_random, 4000))),
    (301, None),
    (302, ""),
    (None, "no id"),
    *DOCS[:20],
]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> TokenShards:
    output_dir = str(tmp_path_factory.mktemp("shards") / "with space")
    write_shards(frame(spark, DOCS), RANKS, output_dir, LAYOUT)
    return TokenShards.load(spark, output_dir)


def test_shards_round_trip_input_rows(spark, written):
    sequences = list(written.read())
    index = collect_by_id(written.index(spark), "n_tokens", "doc_ids")
    assert (
        sorted(index) == list(range(written.n_sequences))
        and len(sequences) == written.n_sequences
    )
    decoded, pending = [], []
    for slot in Permutation(written.n_sequences, "test").forward(
        np.arange(written.n_sequences)
    ):
        n_tokens, doc_ids = index[slot]
        for token in sequences[slot][:n_tokens].tolist():
            if token == written.end_id:
                decoded.append((doc_ids.pop(0), REFERENCE_TOKENIZER.decode(pending)))
            pending = [] if token == written.end_id else [*pending, token]
        assert len(doc_ids) == bool(pending) and set(sequences[slot][n_tokens:]) <= {
            written.end_id
        }
    assert Counter(decoded) == Counter(row for row in DOCS if row[1])
    assert all(previous != current for previous, current in zip(decoded, decoded[1:]))


def test_slots_have_fixed_stride_offsets_and_support_resumed_reads(spark, written):
    files = [
        path.read_bytes()
        for path in sorted(Path.from_uri(written.folder).glob("shard-*.bin"))
    ]
    assert len(files) > 8 and {len(file) for file in files[:-1]} == {50 * 64 * 2}
    for slot, (shard, offset, crc) in collect_by_id(
        written.index(spark), "shard", "byte_offset", "crc32"
    ).items():
        assert (shard, offset, crc) == (
            slot // 50,
            slot % 50 * 128,
            zlib.crc32(files[shard][offset : offset + 128]),
        )
    assert np.array_equal(list(written.read(123)), list(written.read())[123:])


def test_shards_are_deterministic_across_input_order_and_retry_after_failure(
    spark, written, tmp_path, monkeypatch
):
    docs_df = frame(spark, DOCS[::-1], partitions=5)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(shards.files, "write_json", lambda *_: 1 / 0)
        write_shards(docs_df, RANKS, str(tmp_path), LAYOUT)
    assert np.array_equal(
        list(write_shards(docs_df, RANKS, str(tmp_path), LAYOUT).read()),
        list(written.read()),
    )
    with pytest.raises(FileExistsError):
        write_shards(docs_df, RANKS, str(tmp_path), LAYOUT)


def test_heavily_duplicated_row_does_not_skew_runs(spark):
    runs_df, n_runs = shards._partition_into_runs(
        frame(spark, [(1, "hot")] * 2000 + [(2, "cold")])
    )
    assert Counter(row.doc_id for row in runs_df.collect()) == {1: 2000, 2: 1}
    assert (
        max(collect_by_id(runs_df.groupBy("run").count(), "count").values())
        < 3 * 2000 / n_runs
    )

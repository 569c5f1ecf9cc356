import re
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm.bloom import BloomFilter
from marketlens.llm.components import connected_components
from marketlens.llm.documents import texts_by_id, exclude_documents
from marketlens.llm.feistel import Permutation
from marketlens.llm.tasks import iter_text_chunks
from marketlens.llm.words import (
    ALPHANUMERIC_WORD_PATTERN,
    ASCII_PUNCTUATION_AND_SPACE,
    WHITESPACE_DELIMITED_WORD_PATTERN,
    WHITESPACE,
    TokenizedTexts,
    mix64,
)
from marketlens.llm.workspace import SHUFFLE_CLEANUP_KEY, Workspace
from tests.llm.support import ASCII_LOWER, find_connected_components, frame

TEXTS = st.lists(
    st.text("aAbÉé1 \t\n\x0b\x00-_\xa0", max_size=60), min_size=1, max_size=5
)


@settings(database=None, deadline=None)
@given(
    TEXTS,
    st.sampled_from(
        [
            (WHITESPACE, WHITESPACE_DELIMITED_WORD_PATTERN),
            (ASCII_PUNCTUATION_AND_SPACE, ALPHANUMERIC_WORD_PATTERN),
        ]
    ),
)
def test_tokens_match_regex_and_hash_without_collisions(texts, tokenization):
    tokens = TokenizedTexts([text.encode() for text in texts], tokenization[0])
    expected = [
        re.findall(tokenization[1], text.translate(ASCII_LOWER)) for text in texts
    ]
    actual = [
        tokens.data[start:end].decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ]
    assert actual == sum(expected, []) and tokens.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(zip(actual, tokens.hashes)))
        == len(set(actual))
        == len(set(tokens.hashes))
    )


def test_shingles_do_not_cross_text_boundaries():
    shingles = TokenizedTexts([b"x a b", b"a b c", b"a b"]).shingles(3)
    assert shingles[1] == shingles[6] != shingles[3]


def test_text_chunks_preserve_rows_and_have_bounded_size():
    batch = pa.record_batch(
        {"text": [b"", b"a" * 9, b"b" * 50, b"c", b"", b"d" * 9, b"e"]}
    )
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_text_chunks([batch, batch.slice(0, 0)], 10)
    ]
    assert sum(chunks, []) == batch["text"].to_pylist()
    assert all(len(b"".join(chunk[:-1])) <= 10 for chunk in chunks)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 63, 64, 65, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, "key")
    values = np.arange(size)
    permuted = permutation.forward(values)
    assert (
        sorted(permuted) == values.tolist()
        and (permutation.backward(permuted) == values).all()
    )


def test_permutation_decorrelates_neighbours_and_depends_on_key():
    values = np.arange(10_000)
    permuted_a, permuted_b = (
        Permutation(len(values), key).forward(values) for key in "ab"
    )
    assert (
        max(
            abs(np.corrcoef(permuted_a, other)[0, 1])
            for other in (values, permuted_b, np.roll(permuted_a, 1))
        )
        < 0.05
    )
    with pytest.raises(ValueError):
        Permutation(5, "a").forward([5])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(50_000))
    bloom = BloomFilter.of(
        spark.createDataFrame(pa.table({"hash": hashes[:2000]})), "hash"
    )
    assert (
        bloom.may_hold(hashes[:2000]).all() and bloom.may_hold(hashes[2000:]).sum() <= 5
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(1)
    chain = rng.sample(range(-50, 150), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 500)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(160)
    ]
    with Workspace() as workspace:
        actual = dict(
            connected_components(
                frame(spark, edges, "a bigint, b bigint").select("a", "b"), workspace
            ).collect()
        )
    assert actual == {
        node: root
        for node, root in find_connected_components(set(sum(edges, ())), edges).items()
        if node != root
    }


def test_documents_are_deduplicated_by_id_and_null_ids_are_dropped(spark):
    docs_df = frame(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d"), (3, None)],
    )
    assert sorted(map(tuple, texts_by_id(docs_df).collect())) == [
        (1, "b"),
        (2, "c"),
        (3, None),
    ]
    edge_case_df = docs_df.selectExpr("1 AS `a.b`", "map(1, 2) AS m", "*")
    filtered_df = exclude_documents(edge_case_df, frame(spark, [(2, "")]))
    assert filtered_df.columns == edge_case_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [1, 3]


def test_workspace_removes_tables_and_restores_session_config(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    with Workspace() as workspace:
        file = Path.from_uri(workspace.store(spark.range(3)).inputFiles()[0])
        assert file.exists()
    assert not file.exists() and spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting

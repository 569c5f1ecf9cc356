from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm.minhash import MinHash, near_duplicates
from tests.llm.support import (
    collect_by_id,
    find_connected_components,
    frame,
    generate_words,
    split_words,
)


def brute_force_near_duplicates(docs, width: int, threshold: str) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in docs:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
        } - {()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and Fraction(overlap, len(shingles[a] | shingles[b])) >= Fraction(threshold)
    ]
    return {
        doc_id: (len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(shingles, edges).items()
    }


def replace_random_words(rng: Random, words: list[str], n_edits: int) -> list[str]:
    edit_indices = rng.sample(range(len(words)), n_edits)
    return [
        generate_words(rng, 1)[0] if i in edit_indices else word
        for i, word in enumerate(words)
    ]


@pytest.mark.parametrize(("width", "similarity"), [(3, "0.85"), (5, "0.8")])
def test_connected_components_match_brute_force(spark, width, similarity):
    rng = Random(width)
    hot_words, base_words, sliding_words, boilerplate = (
        generate_words(rng, size) for size in (100, 120, 400, 60)
    )
    texts = [replace_random_words(rng, hot_words, rng.randrange(5)) for _ in range(90)]
    texts += [
        replace_random_words(rng, base_words, rng.randint(1, 3)) for _ in range(40)
    ]
    texts += [sliding_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        boilerplate + generate_words(rng, rng.randrange(3, 40)) for _ in range(60)
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    result_df = near_duplicates(
        frame(spark, docs), MinHash(width, float(similarity), block_size=24)
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_duplicates(docs, width, similarity)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_words, short_words, medium_words = (
        generate_words(Random(size), size) for size in (150_000, 22, 102)
    )
    texts = [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB",
        "É b",
        "é b",
        "a b a b a",
        "b a b a",
        " ".join(long_words),
    ]
    texts += [
        " ".join(words)
        for words in (
            long_words[9000:],
            short_words,
            short_words[3:],
            medium_words,
            medium_words[16:],
        )
    ]
    docs = list(enumerate(texts))
    actual = collect_by_id(
        near_duplicates(
            frame(spark, [*docs, docs[4], (None, "a b")]), MinHash(3, 0.85)
        ),
        "component_id",
    )
    assert [actual[doc_id] for doc_id in sorted(actual)] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        8,
        10,
        10,
        12,
        12,
        14,
        15,
    ]


def test_signature_matches_are_binomial_and_meet_min_matches():
    minhash = MinHash(shingle_words=1)
    rng = Random(0)
    matches = []
    for _ in range(400):
        words = [str(rng.random()) for _ in range(100)]
        pair = pa.record_batch(
            {
                "id": [0, 1],
                "text": [
                    " ".join(subset).encode() for subset in (words[:90], words[10:])
                ],
            }
        )
        matches.append(np.equal(*minhash.sketches(pair)["signature"]).sum())
    assert np.mean(matches) == pytest.approx(128 * 0.8, abs=0.8)
    assert np.std(matches) == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.15)
    assert (
        min(matches) >= minhash.min_matches == 79
        and MinHash(similarity=1).min_matches == 128
    )


def test_rejects_similarity_threshold_too_low_for_signature():
    with pytest.raises(ValueError):
        MinHash(similarity=0.05)

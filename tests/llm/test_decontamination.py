import math
from random import Random

import pytest

from marketlens.llm.decontamination import (
    OverlapConfig,
    measure_contamination,
    drop_contaminated,
    find_passages,
)
from tests.llm.support import collect_by_id, frame, generate_words

ITEMS_DDL = "item_id bigint, text string"
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def test_hits_are_counted_once_per_word_and_items_once_per_document(spark):
    filler = " ".join(generate_words(Random(0), 200_000))
    docs = [
        (1, f"Before: {TWELVE_WORDS.upper().replace(' ', ', ')}. After"),
        (2, "one two three four five six seven eight nine"),
        (3, "one two three four five six seven eight nine ten X " * 2),
        (4, f"{filler} Ça va"),
        (5, "ça va"),
        (6, None),
        (7, " ... "),
        (8, "solo"),
        (8, "solo"),
        (None, TWELVE_WORDS),
    ]
    items = [
        (10, TWELVE_WORDS),
        (10, TWELVE_WORDS),
        (9, TWELVE_WORDS[4:]),
        (2, "Ça VA"),
        (3, None),
        (4, "?!"),
        (None, "solo"),
    ]
    assert collect_by_id(
        measure_contamination(frame(spark, docs), frame(spark, items, ITEMS_DDL)),
        "n_words",
        "n_hit",
        "item_ids",
    ) == {
        1: (14, 12, [9, 10]),
        2: (9, 0, []),
        3: (22, 20, [10]),
        4: (200_002, 2, [2]),
        5: (2, 0, []),
        6: (0, 0, []),
        7: (0, 0, []),
        8: (1, 1, []),
    }


def brute_force_contamination(docs, items, config: OverlapConfig) -> set[tuple]:
    passages = set()
    for item_id, item in items:
        for window_start in range(max(1, len(item) - config.window_words + 1)):
            window = item[window_start : window_start + config.window_words]
            shingle_size = min(config.shingle_words, len(window))
            offsets = range(len(window) - shingle_size + 1)
            max_misses = len(offsets) - math.ceil(len(offsets) * config.containment)
            for doc_id, doc in docs:
                for start in range(len(doc) - len(window) + 1):
                    nb_matches = sum(
                        any(
                            doc[start + j :][:shingle_size] == window[i:][:shingle_size]
                            for j in offsets
                            if abs(i - j) <= max_misses
                        )
                        for i in offsets
                    )
                    if nb_matches + max_misses >= len(offsets):
                        passages.add(
                            (
                                doc_id,
                                item_id,
                                " ".join(window),
                                start,
                                start + len(window),
                                nb_matches / len(offsets),
                            )
                        )
    return passages


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(5, 3), OverlapConfig(7, 2, containment=0.625)]
)
def test_find_passages_matches_brute_force_with_frequently_repeated_shingles(
    spark, overlap
):
    rng = Random(3)
    docs = [(doc_id, rng.choices("abc", k=rng.randrange(50))) for doc_id in range(30)]
    items = [
        (item_id, rng.choices("abc", k=size))
        for item_id, size in enumerate([2, 4, 5, 7, 9, 12])
    ]
    doc_rows, benchmark_rows = (
        [(row_id, " ".join(words)) for row_id, words in rows] for rows in (docs, items)
    )
    actual = find_passages(
        frame(spark, doc_rows), frame(spark, benchmark_rows, ITEMS_DDL), overlap
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        brute_force_contamination(docs, items, overlap)
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = frame(spark, [(1, TWELVE_WORDS), (2, None)])
    assert sorted(
        drop_contaminated(docs_df, frame(spark, [], ITEMS_DDL)).collect()
    ) == sorted(docs_df.collect())

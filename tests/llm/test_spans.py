from itertools import groupby
from random import Random

import pytest

from marketlens.llm.spans import SpanConfig, remove_duplicate_spans, split_sentences_sql
from tests.llm.support import collect_by_id, frame, generate_words


def test_sentence_splitting_is_lossless(spark):
    expected = [
        ["One. ", "Two?!  ", "Pi is 3.14\n\n", 'He said "go." ', "End"],
        ["\n ", "你好。", "再见！", "..."],
        ["word " * 100_000 + "a.b" * 50_000],
        [],
    ]
    docs_df = frame(spark, enumerate(map("".join, expected)))
    assert collect_by_id(
        docs_df.selectExpr("doc_id", f"{split_sentences_sql('text')} AS found"), "found"
    ) == dict(enumerate(expected))


def brute_force_duplicate_spans(
    docs: dict[int, list[str]], config: SpanConfig
) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, sentences in sorted(docs.items()):
        words = [tuple(sentence.lower().split()) for sentence in sentences]
        duplicate_indices = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + config.sentences, len(words)) + 1):
                span = tuple(words[start:end])
                if (
                    len(span) == config.sentences
                    or sum(map(len, span)) >= config.min_words > 0
                ):
                    duplicate_indices |= (
                        set(range(start, end)) if span in seen else set()
                    )
                    seen.add(span)
        deduplicated_text, removed = "", []
        for is_duplicate, indices in groupby(
            range(len(words)), duplicate_indices.__contains__
        ):
            segment = "".join(sentences[i] for i in indices)
            if is_duplicate:
                removed.append(segment)
            else:
                deduplicated_text += segment
        results[doc_id] = deduplicated_text, removed, len(" ".join(removed).split())
    return results


@pytest.mark.parametrize("spans", [SpanConfig(), SpanConfig(sentences=2, min_words=0)])
def test_removes_duplicate_spans_and_keeps_first_occurrence(spark, spans):
    rng = Random(5)
    sentence_pool = [
        " ".join(generate_words(rng, size))
        for size in (1, 1, 2, 3, 5, 7, 9, 12, 19, 20)
    ]
    docs = {
        doc_id: [
            rng.choice([str, str.upper])(rng.choice(sentence_pool))
            + rng.choice([". ", ".\n", ".  "])
            for _ in range(rng.randrange(25))
        ]
        for doc_id in rng.sample(range(-99, 99), 60)
    }
    result_df = remove_duplicate_spans(
        frame(
            spark, [(doc_id, "".join(sentences)) for doc_id, sentences in docs.items()]
        ),
        spans,
    )
    assert collect_by_id(
        result_df, "text", "removed", "n_removed_words"
    ) == brute_force_duplicate_spans(docs, spans)


def test_handles_duplicate_null_empty_and_long_documents(spark):
    long_text = "".join(f"Sentence number {i}. " for i in range(40_000))
    docs = [
        (1, long_text),
        (1, long_text),
        (2, f"Mine. {long_text}Also mine"),
        (3, long_text),
        (4, None),
        (5, ""),
        (None, long_text),
    ]
    docs += [(6, "Yes. No. Maybe."), (7, "Yes. No. Maybe.")]
    assert collect_by_id(
        remove_duplicate_spans(frame(spark, docs)), "text", "n_removed_sentences"
    ) == {
        1: (long_text, 0),
        2: ("Mine. Also mine", 40_000),
        3: ("", 40_000),
        4: (None, 0),
        5: ("", 0),
        6: ("Yes. No. Maybe.", 0),
        7: ("", 3),
    }


def test_removes_duplicate_sentence_window_regardless_of_word_count(spark):
    span = "It rained. We left. Nobody minded. "
    docs = [
        (1, f"One start. {span}One end."),
        (2, f"Another start. {span}Another end."),
        (3, "It rained. We left. No."),
    ]
    assert collect_by_id(
        remove_duplicate_spans(frame(spark, docs)), "text", "removed"
    ) == {
        1: (docs[0][1], []),
        2: ("Another start. Another end.", [span]),
        3: (docs[2][1], []),
    }

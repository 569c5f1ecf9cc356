from random import Random

import numpy as np
import pytest

from marketlens.llm import language
from tests.llm.support import collect_by_id, frame

LABELLED_DOCS_DDL = "doc_id bigint, text string, lang string"
# Synthetic languages. 'two' is written in two scripts; 'foreign' and 'cousin' are never labelled.
SYLLABLES = {
    "one": "ka ki ko mu mi na no shi ta te".split(),
    "two": "ber gen lich und sch ein au zu".split(),
    "two in another script": "да ни ко ло при ст ов".split(),
    "three": "eau que ment ai oi les tion é".split(),
    "foreign": "κα λη μερ ος πο τι".split(),
    "cousin": "xy wy qwa fju pyx vyf ad".split(),
}


def generate_text(rng: Random, lang: str, size: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(size)
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rng = Random(0)
    rows = [
        (generate_text(rng, lang, rng.randint(2, 200)), lang.split()[0])
        for lang in list(SYLLABLES)[:4] * 150
    ]
    mislabelled = [(generate_text(rng, "three", 300), "one") for _ in range(15)]
    edge_cases = [
        (None, "one"),
        ("123", "digits"),
        (generate_text(rng, "foreign", 99), None),
    ]
    docs_df = frame(
        spark,
        [(i, *row) for i, row in enumerate(rows + mislabelled + edge_cases)],
        LABELLED_DOCS_DDL,
    )
    return language.fit(docs_df, language.Training(sample_per_language=120))


def test_unseen_texts_of_any_length_are_classified_correctly_and_accepted(
    spark, classifier
):
    rng = Random(1)
    cases = [
        (lang, size)
        for lang in list(SYLLABLES)[:4]
        for size in (3, 10, 40, 300, 100_000)
    ]
    docs_df = frame(
        spark,
        [
            (doc_id, generate_text(rng, *case).title(), "one")
            for doc_id, case in enumerate(cases)
        ],
        LABELLED_DOCS_DDL,
    )
    result_df = language.identify_languages(docs_df, classifier)
    assert collect_by_id(result_df, "lang_pred", "rejected") == {
        i: (lang.split()[0], False) for i, (lang, _) in enumerate(cases)
    }
    assert all(0 < score <= 1 for score in collect_by_id(result_df, "score").values())
    assert classifier.languages.count("two") > 1 and set(classifier.languages) == {
        "one",
        "two",
        "three",
    }


def test_unknown_languages_are_rejected_and_texts_without_letters_are_undetermined(
    spark, classifier
):
    rng = Random(2)
    valid_row = (6, generate_text(rng, "one", 50))
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ½"),
        (4, generate_text(rng, "foreign", 80)),
        (5, generate_text(rng, "cousin", 80)),
    ]
    docs_df = frame(spark, [*rows, valid_row, valid_row, (None, "kaki")])
    actual = collect_by_id(
        language.identify_languages(docs_df, classifier),
        "lang_pred",
        "score",
        "rejected",
    )
    assert actual[1] == actual[2] == actual[3] == ("und", 0, True)
    assert actual[4][0] in classifier.languages and actual[4][2] and actual[5][2]
    assert (
        language.drop_rejected(docs_df, classifier).collect()
        == docs_df.filter("doc_id = 6").limit(1).collect()
    )


def test_rejection_thresholds_vary_by_text_length(spark, classifier):
    rng = Random(4)
    rows = [
        (doc_id, generate_text(rng, "two", size), "two")
        for doc_id, size in enumerate([1, 2, 4, 8, 200] * 60)
    ]
    thresholds = language._fit_rejection_thresholds(
        frame(spark, rows, LABELLED_DOCS_DDL).select("text", "lang"), classifier, 0.7
    )["two"]
    assert (
        0 < thresholds[0] < 0.05
        and len(set(thresholds[8:])) >= 5
        and thresholds[-1] == thresholds.max() > 0.6
    )


def test_chunking_does_not_change_char_ngram_counts(monkeypatch):
    text = generate_text(Random(3), "three", 500)
    expected = language._char_ngram_counts(text)
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 7)
    assert np.array_equal(
        language._char_ngram_counts(text), expected
    ) and expected.sum() == 3 * len(text.replace(" ", ""))


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = frame(spark, [(1, "kaki", None)], LABELLED_DOCS_DDL)
    assert collect_by_id(
        language.identify_languages(docs_df, language.fit(docs_df)),
        "lang_pred",
        "rejected",
    ) == {1: ("und", True)}

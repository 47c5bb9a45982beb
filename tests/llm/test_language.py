"""Test hyperdimensional language profiles against their definition and held-out synthetic text."""

from collections import Counter

import numpy as np
import pytest

from tallylake.llm.language import (
    LanguageProfiles,
    LetterEmbeddings,
    drop_unidentified,
    identify_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    table,
    to_sorted_tuples,
    with_edge_case_rows,
)


def make_labelled_df(spark, rows):
    return table(spark, rows, lang="string", text="string")


@pytest.fixture(scope="module")
def training(spark):
    doc_counts = {"xx": 60, "yy": 5, "zz": 5}
    rows = [
        (lang, generate_text(80, n, lang))
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    return make_labelled_df(
        spark, [*rows, (None, "abc"), ("xx", None), ("digits", "123")]
    )


@pytest.fixture(scope="module")
def profiles(training) -> LanguageProfiles:
    return LanguageProfiles.learn(training)


def test_text_vector_is_weighted_sum_of_bound_trigrams():
    embeddings = LetterEmbeddings(256)
    text = (
        generate_text(900, 1)
        + generate_text(900, 2, "yy")
        + generate_text(900, 3, "zz")
    )
    padded = f" {text} ".replace(" ", "\0")
    trigram_counts = Counter(zip(padded, padded[1:], padded[2:]))
    keys = np.array(
        [(ord(a) << 18 | ord(b)) << 18 | ord(c) for a, b, c in trigram_counts]
    )
    expected = np.rint(8 * np.sqrt(list(trigram_counts.values()))) @ (
        1.0 - 2 * embeddings.bind(keys)
    )
    noisy_text = text.replace("t", "T").replace(" ", " 7, ")
    assert (
        embeddings.bundle([embeddings.count_trigrams(noisy_text)])[0].tolist()
        == expected.tolist()
    )


def test_trigram_binding_is_order_sensitive():
    forward, backward = LetterEmbeddings().bind(
        np.array([1 << 36 | 2 << 18 | 3, 3 << 36 | 2 << 18 | 1])
    )
    assert np.mean(forward == backward) == pytest.approx(0.5, abs=0.04)


def test_identifies_short_held_out_texts(profiles):
    assert profiles.languages == tuple(SYLLABLES)
    for lang in SYLLABLES:
        predictions = profiles.predict(
            [generate_text(5, 1_000 + n, lang) for n in range(100)]
        )
        assert {
            (predicted_lang, accepted) for predicted_lang, _, accepted in predictions
        } == {(lang, True)}


def test_profiles_do_not_depend_on_partitioning(training, profiles):
    retrained = LanguageProfiles.learn(training.coalesce(1), profiles.space)
    assert retrained.prototypes.tolist() == profiles.prototypes.tolist()


def test_handles_edge_cases_and_unknown_scripts(spark, profiles):
    docs = make_documents_df(
        spark,
        with_edge_case_rows([generate_text(50_000, 9, "yy"), "καλημέρα σε όλους σας"]),
    )
    predictions = to_sorted_tuples(identify_language(docs, profiles))
    by_id = {doc_id: rest for doc_id, *rest in predictions}
    assert len(predictions) == len(set(predictions)) + 1 == docs.count()
    assert by_id[0][0] == "yy" and by_id[None][0] == "xx"
    assert [by_id[n] for n in (2, 3, 4, 6)] == [["und", 0, False]] * 4
    assert all(0 <= score <= 1 for _, score, _ in by_id.values())
    identified_docs = drop_unidentified(docs, profiles)
    assert identified_docs.columns == docs.columns
    assert to_sorted_tuples(identified_docs.select("doc_id")) == [(0,), (0,), (None,)]


def test_ties_break_alphabetically_and_empty_profiles_predict_undetermined(
    spark, profiles
):
    tied_profiles = LanguageProfiles.learn(
        make_labelled_df(spark, [("b", "same"), ("a", "same")]), profiles.space
    )
    assert tied_profiles.predict(["same"]) == [("a", 1.0, True)]
    empty_profiles = LanguageProfiles.learn(make_labelled_df(spark, []), profiles.space)
    assert empty_profiles.predict(["text", "1"]) == [
        ("und", 0, True),
        ("und", 0, False),
    ]
    assert identify_language(make_documents_df(spark, []), empty_profiles).isEmpty()

"""Tests for fuzzy matching and entity resolution of country names. All names are synthetic."""

import unicodedata

from joulebook.quality.names import (
    build_canonical_name_mapping,
    resolve_country_identities,
    run_country_name_matches,
    with_canonical_names,
)
from tests.brute_force import edit_distance
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    table,
    collect_tuples,
    write_dataset,
)


def reference_normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFKD", name).lower()
    return "".join(
        c
        for c in decomposed
        if unicodedata.category(c) in ("Lu", "Ll", "Lt", "Lm", "Lo", "Nd")
    )


def test_fuzzy_matches_equal_brute_force_pairwise_comparison(spark, folder):
    energy_names, education_names = (
        {
            name
            for (name,) in connect_duckdb(folder)
            .sql(f"SELECT country FROM {feed}")
            .fetchall()
            if name and reference_normalize_name(name)
        }
        for feed in ("energy_feed", "education_feed")
    )
    expected = []
    for name in education_names - energy_names:
        distances = (
            (
                edit_distance(
                    reference_normalize_name(name),
                    reference_normalize_name(candidate),
                    2,
                ),
                candidate,
            )
            for candidate in energy_names
        )
        matches = sorted(match for match in distances if match[0] is not None)
        expected += [
            (name, candidate, distance, (distance, candidate) == matches[0])
            for distance, candidate in matches
        ]
    assert_rows_equal(run_country_name_matches(spark, folder), expected)


def test_edit_distance_ignores_case_accents_and_punctuation(spark, tmp_path):
    long_name = "United " * 60
    energy_names = [
        "Côte d'Or",
        "cote dor",
        "Cotedar",
        "...",
        "Same",
        long_name + "Isles",
    ]
    education_names = [
        "COTE-D OR",
        "---",
        "Same",
        None,
        long_name + "Isle",
        long_name + "Lands",
    ]
    feeds = {"energy_feed": energy_names, "education_feed": education_names}
    folder = write_dataset(
        tmp_path,
        {feed: [{"country": name} for name in names] for feed, names in feeds.items()},
    )
    expected = [
        ("COTE-D OR", "Côte d'Or", 0, True),
        ("COTE-D OR", "cote dor", 0, False),
        ("COTE-D OR", "Cotedar", 1, False),
        (long_name + "Isle", long_name + "Isles", 1, True),
    ]
    assert_rows_equal(run_country_name_matches(spark, folder), expected)


def test_identity_resolution_links_country_codes_transitively_across_feeds(spark):
    energy_rows = [
        ("Dland", "X"),
        ("Cland", "X"),
        ("Bland", "Z"),
        ("Aland", "Z"),
        ("Eland", ""),
        (None, "X"),
    ]
    education_rows = [("Cland", "Y"), ("Bland", "Y"), ("Fland", ""), ("X", None)]
    feeds = (
        table(
            spark,
            name,
            [{"country": country, "country_code": code} for country, code in rows],
        )
        for name, rows in (
            ("energy_feed", energy_rows),
            ("education_feed", education_rows),
        )
    )
    expected = [(f"{letter}land", "Aland", 4, 3) for letter in "ABCD"]
    assert_rows_equal(
        resolve_country_identities(*feeds),
        expected + [(name, name, 1, 0) for name in ("Eland", "Fland", "X")],
    )


def test_canonical_mapping_merges_by_code_and_normalized_name_but_not_fuzzy_match(
    spark,
):
    name_code_pairs = [
        ("Zaland", "Z"),
        ("Zaland", None),
        ("Old Zaland", "Z"),
        ("OLD-ZALAND", None),
        ("Zeland", None),
    ]
    name_code_pairs += [("...", None), ("---", ""), (None, "Z")]
    feed_df = table(
        spark,
        "energy_feed",
        [{"country": name, "country_code": code} for name, code in name_code_pairs],
    )
    mapping_df = build_canonical_name_mapping(feed_df)
    expected_merged = [
        ("Zaland", "Zaland", 2),
        ("Old Zaland", "Zaland", 1),
        ("OLD-ZALAND", "Zaland", 1),
    ]
    assert_rows_equal(
        mapping_df,
        expected_merged + [(name, name, 1) for name in ("Zeland", "...", "---")],
    )
    names = collect_tuples(with_canonical_names(feed_df, mapping_df), "country")
    assert_rows_equal(names, zip(["Zaland"] * 4 + ["Zeland", "...", "---", None]))

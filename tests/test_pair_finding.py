"""The operators that find pairs without trying them all, against trying them all."""

from collections import Counter
from fractions import Fraction
from heapq import nsmallest
from itertools import combinations, product
from random import Random

import pytest

from claimgraph.model import CHEMICAL, DISEASE, PHENOTYPE
from claimgraph.operators.edit_distance import find_fuzzy_matches
from claimgraph.operators.overlaps import (
    MAX_NARROW_HUBS,
    count_paths,
    get_top_k_by_path_weight,
    sum_counts_over_hubs,
)
from claimgraph.operators.set_similarity import find_similar_sets
from claimgraph.plans.network import queries as network
from claimgraph.plans.questions.queries import suggest_terms
from claimgraph.plans.sql import load_sql
from tests.support import by_hand
from tests.support.metrics import measured_work
from tests.support.tables import (
    assert_matches_sql,
    bag,
    create_df,
    run_with_table_fixtures,
    read_rows,
    write_tables,
)


def words(random, count, longest, letters="ab🧪"):
    return {
        "".join(random.choices(letters, k=random.randint(1, longest)))
        for _ in range(count)
    }


def column(spark, name, values):
    return create_df(spark, f"{name} string", [(value,) for value in sorted(values)])


@pytest.mark.parametrize("shared_end", ["", "-syndrome"])
def test_every_pair_within_two_edits_is_found(spark, shared_end):
    random = Random(6)
    terms, texts = (
        {word + shared_end for word in words(random, 900, 6)} for _ in range(2)
    )
    terms |= {
        word + shared_end
        for word in words(random, 900, 4, "cdefghijk")
        if len(word) == 4
    }
    found = find_fuzzy_matches(
        column(spark, "term", terms), column(spark, "text", texts)
    )
    assert bag(found) == bag(by_hand.reference_fuzzy_matches(terms, texts))


@run_with_table_fixtures("sample", "odd", "empty")
def test_unknown_terms_get_their_three_closest_names(spark, folder):
    def folded(table, name):
        return {
            (row[name] or "").strip().lower() for row in read_rows(folder, table)
        } - {""}

    names = folded("stored_nodes", "name")
    expected = []
    for term in folded("questions", "term"):
        if not any(term in name for name in names):
            close = sorted(
                (edits, name)
                for _, name, edits in by_hand.reference_fuzzy_matches([term], names)
            )
            expected += [
                (term, n, name, edits) for n, (edits, name) in enumerate(close[:3], 1)
            ]
    assert bag(suggest_terms(spark, folder)) == bag(expected)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_every_pair_of_similar_sets_is_found(spark, threshold):
    random = Random(7)
    sizes = (random.randint(1, 25) for _ in range(250))
    sets = dict(
        enumerate({int(40 * random.random() ** 2) for _ in range(n)} for n in sizes)
    )
    members = create_df(
        spark, "set int, item int", [(n, item) for n in sets for item in sets[n]] * 2
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if Fraction(len(x & y), len(x | y)) >= Fraction(str(threshold))
    ]
    assert expected and bag(find_similar_sets(members, threshold)) == bag(expected)


def test_paths_over_hubs_are_counted_without_listing_their_pairs(spark):
    random = Random(8)

    def touches(via):
        return random.random() < (0.6 if via < 3 else 0.01)

    left = [(a, via) for a in range(200) for via in range(60) if touches(via)]
    reached = ((via, b) for b in range(200) for via in range(60) if touches(via))
    right = [(via, b, random.randint(1, 2)) for via, b in reached]
    pairs = product(range(200), repeat=2)
    barred = {(a, b) for a, b in pairs if random.random() < (0.9 if a < 3 else 0.05)}
    totals = Counter()
    for a, via in left:
        totals.update({(a, b): weight for other, b, weight in right if other == via})
    expected = []
    for a in range(200):
        allowed = (b for b in range(200) if totals[a, b] >= 2 and (a, b) not in barred)
        open_to = sorted((-totals[a, b], b) for b in allowed)
        expected += [(a, b, -n, place) for place, (n, b) in enumerate(open_to[:4], 1)]

    sides = create_df(spark, "a int, via int", left), create_df(
        spark, "via int, b int, weight int", right
    )
    assert bag(
        get_top_k_by_path_weight(*sides, 4, 2, create_df(spark, "a int, b int", barred))
    ) == bag(expected)
    assert sum(part.count() for part in count_paths(*sides)[:4]) < len(totals) / 10


def test_forty_hubs_are_not_joined_pair_by_pair(spark):
    def touched(row):
        return {(row + step) % 40 for step in range(1 + row % 3)}

    left = [(a, via) for a in range(4000) for via in touched(a)]
    right = [(via, b, 1) for b in range(4000) for via in touched(b)]
    best = {
        a: sorted((-len(touched(a) & touched(b)), b) for b in range(4000))[:3]
        for a in range(120)
    }
    expected = [
        (a, b, -n, at)
        for a in range(4000)
        for at, (n, b) in enumerate(best[a % 120], 1)
    ]
    sides = create_df(spark, "a int, via int", left), create_df(
        spark, "via int, b int, weight int", right
    )
    assert bag(get_top_k_by_path_weight(*sides, 3)) == bag(expected)
    paths = count_paths(*sides)
    assert paths.direct.isEmpty() and paths.over_hubs.count() < len(left)


def test_rows_with_five_random_hubs_each_are_not_all_paired(spark):
    random, rows_written = Random(4), []
    for size in (1500, 3000):
        touched = [
            {*random.sample(range(40), 5), 99 + n % size // 3} for n in range(2 * size)
        ]
        left, right = touched[:size], touched[size:]
        left[0] = right[0] = set(range(12))
        expected = []
        for a, own in enumerate(left):
            best = nsmallest(
                3, ((-len(own & other), b) for b, other in enumerate(right))
            )
            expected += [
                (a, b, -n, place) for place, (n, b) in enumerate(best, 1) if n <= -2
            ]
        a_rows = [(a, via) for a, own in enumerate(left) for via in own]
        b_rows = [(b, via) for b, own in enumerate(right) for via in own]
        sides = create_df(spark, "a int, via int", a_rows), create_df(
            spark, "b int, via int", b_rows
        )
        with measured_work(spark) as work:
            found = bag(
                get_top_k_by_path_weight(
                    sides[0], sides[1].selectExpr("*", "1 AS weight"), 3, 2
                )
            )
        assert found == bag(expected)
        rows_written.append(work.rows_written)
    assert rows_written[1] < 2.5 * rows_written[0] and rows_written[1] < size**2 / 10


def test_a_profile_that_shares_enough_hubs_counts_exactly_once(spark):
    random = Random(3)
    touched = [
        set(random.sample(range(9), random.randint(1, MAX_NARROW_HUBS + 2)))
        for _ in range(200)
    ]
    contacts = [(row, via) for row, own in enumerate(touched) for via in own]
    left = create_df(spark, "a int, via int", contacts)
    paths = count_paths(
        left, left.selectExpr("via", "a AS b", "1 AS weight"), MAX_NARROW_HUBS
    )
    assert paths.narrow and not paths.over_hubs.isEmpty()
    counts = paths.b_profiles.selectExpr("b_profile", "b % 7 AS item", "b + 1 AS count")
    for at_least in (1, 2, 3, MAX_NARROW_HUBS + 1):
        expected = Counter()
        for (a, own), (b, other) in product(enumerate(touched), repeat=2):
            if len(own & other) >= at_least:
                expected[a, b % 7] += b + 1
        sums = sum_counts_over_hubs(paths, counts, at_least).join(
            paths.a_profiles, "a_profile"
        )
        assert bag(sums[["a", "item", "count"]]) == bag(
            (*key, n) for key, n in expected.items()
        )


def test_chemicals_with_five_random_hub_effects_each_are_not_all_paired(
    spark, tmp_path
):
    random, rows_written = Random(2), []
    for size in (1500, 3000):
        sizes, edges = {CHEMICAL: size, DISEASE: 20, PHENOTYPE: 40 + size // 3}, []
        for n in range(size):
            moved = [*random.sample(range(40), 12 if n == 0 else 5), 40 + n // 3]
            outcomes = [(f"{PHENOTYPE}{tail}", "INCREASES") for tail in moved]
            outcomes.append((f"{DISEASE}{random.randrange(20)}", "TREATS"))
            edges += [
                (f"{CHEMICAL}{n}", *outcome, "made up", []) for outcome in outcomes
            ]
        nodes = [(f"{kind}{n}", "", kind) for kind in sizes for n in range(sizes[kind])]
        (tmp_path / str(size)).mkdir()
        folder = write_tables(
            tmp_path / str(size), stored_nodes=nodes, stored_edges=edges
        )
        with measured_work(spark) as work:
            found = network.treatment_candidates(spark, folder)
            assert_matches_sql(found, load_sql("treatment_candidates"), folder)
        rows_written.append(work.rows_written)
    assert rows_written[1] < 2.5 * rows_written[0] and rows_written[1] < size**2 / 10


@pytest.mark.parametrize(
    "query", [network.treatment_candidates, network.phenotype_disease_bridges]
)
def test_hub_chemicals_and_hub_effects_count_like_any_other(spark, tmp_path, query):
    random = Random(9)
    sizes = {CHEMICAL: 160, DISEASE: 150, PHENOTYPE: 120}

    def edges(kind, predicate, usual):
        for head in range(sizes[CHEMICAL]):
            for tail in range(sizes[kind]):
                if random.random() < (0.6 if head < 2 or tail < 2 else usual):
                    yield f"{CHEMICAL}{head}", f"{kind}{tail}", predicate, "made up", []

    folder = write_tables(
        tmp_path,
        stored_nodes=[
            (f"{kind}{n}", "", kind) for kind in sizes for n in range(sizes[kind])
        ],
        stored_edges=[
            *edges(PHENOTYPE, "INCREASES", 0.02),
            *edges(PHENOTYPE, "DECREASES", 0.01),
            *edges(DISEASE, "TREATS", 0.01),
        ],
    )
    assert_matches_sql(query(spark, folder), load_sql(query.__name__), folder)

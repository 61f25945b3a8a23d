"""Tests for the ML models: output invariants on any input, and quality on held-out data."""

import math
from collections import Counter, defaultdict
from itertools import islice
from random import Random

import pytest

from claimgraph.model import EDGE_ENDPOINTS, PREDICATES
from claimgraph.plans.learning import queries
from claimgraph.plans.sql import load_sql
from tests.support import by_hand
from tests.support.tables import (
    run_with_table_fixtures,
    read_rows,
    run_sql,
    write_tables,
)


def load_disease_links(folder):
    _, rows = run_sql(load_sql("chemical_reach"), folder)
    return {
        (chemical, outcome)
        for chemical, outcome, node_type in rows
        if node_type == "Disease"
    }


def validate_link_predictions(spark, folder):
    """Validate link predictions and return confirmed counts: (model, popularity baseline)."""
    links = load_disease_links(folder)
    popularity = Counter(disease for _, disease in links)
    ranked_diseases = sorted(
        popularity, key=lambda disease: (-popularity[disease], disease)
    )
    dump_pairs = {
        (row["chemicalid"], row["diseaseid"])
        for row in read_rows(folder, "chem_disease")
    }
    predictions = defaultdict(list)
    for row in sorted(queries.learn_missing_links(spark, folder).collect()):
        pair = row.chemical_id, row.disease_id
        assert (
            pair not in links
            and row.disease_id in popularity
            and math.isfinite(row.score)
        )
        assert row.confirmed == (pair in dump_pairs)
        predictions[row.chemical_id].append(row)

    baseline = 0
    for chemical in {chemical for chemical, _ in links}:
        eligible = list(
            islice((d for d in ranked_diseases if (chemical, d) not in links), 10)
        )
        baseline += sum((chemical, disease) in dump_pairs for disease in eligible)
        rows = predictions[chemical]
        assert [row.place for row in rows] == list(range(1, len(eligible) + 1))
        assert len({row.disease_id for row in rows}) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return sum(row.confirmed for rows in predictions.values() for row in rows), baseline


def test_link_prediction_beats_popularity_baseline(spark, large_sample):
    confirmed, baseline = validate_link_predictions(spark, large_sample)
    assert confirmed > 1.5 * baseline


@run_with_table_fixtures("odd", "empty")
def test_predicted_links_are_eligible_pairs(spark, folder):
    validate_link_predictions(spark, folder)


def test_evidence_classifier_meets_held_out_auc_threshold(spark, large_sample):
    rows = queries.learn_evidence_kind(spark, large_sample).filter("held_out").collect()
    marker_scores, treats_scores = (
        [row.p_treats for row in rows if row.label == label] for label in (0, 1)
    )
    assert by_hand.compute_auc(treats_scores, marker_scores) > 0.7


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    def train_and_predict(name, held_out_label):
        rng = Random(4)
        labels = [
            rng.choice(["therapeutic", "marker/mechanism", None]) for _ in range(200)
        ]
        rows = [
            (
                n,
                None,
                f"C{n % 13}",
                None,
                None,
                f"D{n % 17}",
                label if n % 5 else held_out_label,
            )
            for n, label in enumerate(labels)
        ]
        folder = write_tables(tmp_path / name, chem_disease=rows)
        return sorted(queries.learn_evidence_kind(spark, folder).collect())

    first = train_and_predict("a", " Therapeutic")
    second = train_and_predict("b", None)
    assert [row.p_treats for row in first] == pytest.approx(
        [row.p_treats for row in second]
    )
    assert [row.label for row in first if row.held_out] == [1] * 40


@run_with_table_fixtures("odd", "empty")
def test_every_pair_has_label_and_probability(spark, folder):
    sql = f"""SELECT head_id, tail_id,
                     CASE WHEN bool_or(predicate = 'TREATS') <> bool_or(predicate LIKE 'MARKER%')
                          THEN bool_or(predicate = 'TREATS')::INT END,
                     min(line_no) % 5 = 0
              FROM ({load_sql("dump_rows")})
              WHERE source_rank = 1 AND head_id IS NOT NULL AND tail_id IS NOT NULL GROUP BY ALL"""
    rows = queries.learn_evidence_kind(spark, folder).collect()
    assert Counter(row[:4] for row in rows) == Counter(run_sql(sql, folder)[1])
    assert all(0 <= row.p_treats <= 1 for row in rows)


def validate_intent_predictions(spark, folder):
    """Validate intent predictions and return labelled held-out (prediction, question) pairs."""
    questions = {row["question_id"]: row for row in read_rows(folder, "questions")}
    rows = queries.learn_question_intent(spark, folder).collect()
    assert sorted(row.question_id for row in rows) == sorted(questions)
    intent_by_text = {}
    for row in rows:
        form = questions[row.question_id]
        valid = form["direction"] in EDGE_ENDPOINTS and form["predicate"] in (
            None,
            *PREDICATES,
        )
        assert row.labelled == valid
        assert row.held_out == (row.question_id % 5 == 0)
        assert (
            row.predicted_direction in EDGE_ENDPOINTS
            and row.predicted_predicate in ("ANY", *PREDICATES)
        )
        assert (
            intent_by_text.setdefault(form["question"].strip().lower(), row[3:])
            == row[3:]
        )
    return [
        (row, questions[row.question_id])
        for row in rows
        if row.labelled and row.held_out
    ]


def test_intent_classifier_meets_held_out_accuracy_thresholds(spark, large_sample):
    held_out = validate_intent_predictions(spark, large_sample)
    direction_hits = sum(
        row.predicted_direction == form["direction"] for row, form in held_out
    )
    predicate_hits = sum(
        row.predicted_predicate == (form["predicate"] or "ANY")
        for row, form in held_out
    )
    assert direction_hits > 0.9 * len(held_out) and predicate_hits > 0.75 * len(
        held_out
    )


@run_with_table_fixtures("odd", "empty")
def test_every_question_has_predicted_intent(spark, folder):
    validate_intent_predictions(spark, folder)


def test_single_training_example_determines_predicted_intent(spark, tmp_path):
    rows = [
        (1, None, "", None, "tail", "TREATS"),
        (5, None, "other words", None, "head", None),
    ]
    [(row, _)] = validate_intent_predictions(
        spark, write_tables(tmp_path, questions=rows)
    )
    assert (row.predicted_direction, row.predicted_predicate) == ("tail", "TREATS")


def test_free_text_lookups_match_form_lookups(spark, sample):
    forms = {row["question_id"]: row for row in read_rows(sample, "questions")}
    contexts = {
        row[0]: row[3] for row in run_sql(load_sql("question_contexts"), sample)[1]
    }
    rows = queries.free_text_contexts(spark, sample).toArrow().to_pylist()
    assert sorted(row["question_id"] for row in rows) == sorted(forms)

    held_out = [
        row for row in rows if row["held_out"] and forms[row["question_id"]]["term"]
    ]
    term_hits = lookup_hits = 0
    for row in held_out:
        form = forms[row["question_id"]]
        expected = form["term"].strip().lower(), form["direction"], form["predicate"]
        term_hits += row["term"] == expected[0]
        if (row["term"], row["direction"], row["predicate"]) == expected:
            if form["source"] is None and form["max_rows"] in (None, 10):
                lookup_hits += 1
                assert row["context"] == contexts[row["question_id"]]
    assert term_hits > 0.85 * len(held_out) and lookup_hits > 0.4 * len(held_out)


def test_lookup_prediction_meets_held_out_exact_match_thresholds(spark, large_sample):
    forms = {row["question_id"]: row for row in read_rows(large_sample, "questions")}
    scores = []
    for row in queries.learn_question_lookups(spark, large_sample).collect():
        form = forms.pop(row.question_id)
        expected = (
            (form["term"] or "").strip().lower(),
            form["direction"],
            form["predicate"] or "ANY",
        )
        valid = form["direction"] in EDGE_ENDPOINTS and form["predicate"] in (
            None,
            *PREDICATES,
        )
        assert row.labelled == (valid and expected[0] != "")
        assert row.recovered == (row[3:6] == expected if row.labelled else None)
        assert (row.predicted_term or "") in form["question"].lower()
        if row.labelled and row.held_out:
            scores.append((row.predicted_term == expected[0], row.recovered))
    term_hits, lookup_hits = map(sum, zip(*scores))
    assert (
        not forms
        and term_hits >= 0.9 * len(scores)
        and lookup_hits >= 0.8 * len(scores)
    )


def test_template_word_vocabulary_is_not_capped(spark, tmp_path):
    def make_question(question_id):
        term = f"name{question_id}"
        return question_id, None, f"Word{question_id // 5}: {term}?", term, "tail"

    folder = write_tables(tmp_path, questions=map(make_question, range(5 * 2500)))
    assert (
        queries.learn_question_lookups(spark, folder).filter("recovered").count()
        == 5 * 2500
    )


@run_with_table_fixtures("odd", "empty")
def test_every_free_text_question_has_context(spark, folder):
    contexts = queries.free_text_contexts(spark, folder).filter(
        "size(context) = n_results"
    )
    assert contexts.count() == len(read_rows(folder, "questions"))


def validate_embeddings(spark, folder):
    adjacency = by_hand.load_adjacency(folder)
    rows = queries.learn_node_embeddings(spark, folder).collect()
    assert sorted(row.ontology_id for row in rows) == sorted(
        filter(adjacency.get, adjacency)
    )
    assert all(len(row.embedding) == 32 for row in rows)
    assert all(math.isclose(math.hypot(*row.embedding), 1) for row in rows)
    return adjacency, {row.ontology_id: row.embedding for row in rows}


def test_neighbours_have_higher_cosine_similarity_than_non_neighbours(spark, sample):
    adjacency, vectors = validate_embeddings(spark, sample)
    rng, nodes = Random(2), sorted(vectors)
    pairs = (rng.sample(nodes, 2) for _ in range(20_000))
    negative_scores = [
        math.sumprod(vectors[a], vectors[b]) for a, b in pairs if b not in adjacency[a]
    ]
    positive_scores = [
        math.sumprod(vectors[a], vectors[b]) for a in nodes for b in adjacency[a]
    ]
    assert by_hand.compute_auc(positive_scores, negative_scores) > 0.9


@run_with_table_fixtures("odd", "empty")
def test_every_linked_node_has_unit_norm_embedding(spark, folder):
    validate_embeddings(spark, folder)

"""Tests for quality filtering and boilerplate removal on handcrafted documents."""

from staylens.llm import line_frequency
from staylens.llm.line_frequency import (
    METRIC_COLUMNS,
    QualityThresholds,
    clean_documents,
    evaluate_documents,
)
from staylens.llm.words import WORD
from tests.comparison import assert_rows, collect_rows
from tests.llm.texts import COLLIDING_COLUMNS, TextGenerator

TEXT_WITH_SOURCE = "doc_id bigint, text string, source string"


def test_computes_quality_metrics(table):
    eight_gram = "a b c d e f g h"
    cases = {
        None: (0, 0, 0, 0, 0),
        "é😀 #<x>\n\n \né😀 #<x>\né😀 #<x>\r": (6, 18, 9, 1, 0),
        f"{eight_gram} x {eight_gram} y": (18, 18, 0, 0, 16),
        "a " * 8: (8, 8, 0, 0, 0),
        "a " * 9 + "b": (10, 10, 0, 0, 9),
        "a " * 200_000: (200_000, 200_000, 0, 0, 200_000),
    }
    evaluated_df = evaluate_documents(table(TEXT_WITH_SOURCE, enumerate(cases)))
    assert collect_rows(evaluated_df.orderBy("doc_id").select(METRIC_COLUMNS)) == list(
        cases.values()
    )


def test_removes_boilerplate_per_host_and_drops_short_documents(cluttered):
    bodies = [TextGenerator(seed).text(50) for seed in range(20)]
    boilerplate = TextGenerator(99).text(25)
    rows, expected = [], []

    def add_case(doc_id, text, source, cleaned):
        rows.append((doc_id, text, source))
        expected.extend(
            [(doc_id, cleaned, source, *["mine"] * len(COLLIDING_COLUMNS))]
            * (cleaned is not None)
        )

    for n in range(5):
        add_case(
            n,
            f"{boilerplate} {n}\n{bodies[n]}\n--\n{boilerplate.upper()}!",
            "big",
            f"{bodies[n]}\n--",
        )
        add_case(None, f"{boilerplate}\n{bodies[5 + n]}", None, bodies[5 + n])
        add_case(10, bodies[10], "big", bodies[10])
    add_case(
        0,
        f"{boilerplate} 0\n{bodies[0]}\n--\n{boilerplate.upper()}!",
        "big",
        f"{bodies[0]}\n--",
    )
    add_case(0, f"{boilerplate}\n{bodies[11]}", "small", f"{boilerplate}\n{bodies[11]}")
    add_case(12, f"{boilerplate}\nlittle else", "big", None)
    add_case(13, "too short", "big", None)
    add_case(14, None, "big", None)
    assert_rows(clean_documents(cluttered(TEXT_WITH_SOURCE, rows)), expected)


def test_removes_line_only_when_both_thresholds_are_exceeded(table):
    rows = [
        (n, TextGenerator(n).text(30) + "\ncommon" * (n < 6), "host") for n in range(20)
    ]
    for thresholds, expected_count in [
        (QualityThresholds(max_line_documents=5, max_line_share=0.25), 6),
        (QualityThresholds(max_line_documents=6, max_line_share=0.25), 0),
        (QualityThresholds(max_line_documents=5, max_line_share=0.3), 0),
    ]:
        evaluated_df = evaluate_documents(
            table(TEXT_WITH_SOURCE, rows), limits=thresholds
        )
        assert (
            evaluated_df.filter(
                "removed_lines = array(1) AND n_removed_chars = 6"
            ).count()
            == expected_count
        )


def test_plans_have_no_python_udfs_and_tokenize_once(table, monkeypatch, capsys):
    def explain_and_store(df, purpose):
        df.explain("formatted")
        return original_stored(df, purpose)

    original_stored = line_frequency.stored
    monkeypatch.setattr(line_frequency, "stored", explain_and_store)
    clean_documents(
        table(TEXT_WITH_SOURCE, [(1, "text", "host")]).repartition(2)
    ).explain("formatted")
    plans = capsys.readouterr().out
    assert "Python" not in plans and "Arrow" not in plans
    assert plans.count(f"{WORD}, 0)") == 1

"""Tests for the toxicity grammar on sentences and the trained model on held-out texts. Abusive text is synthetic."""

import random

import pytest

from siftwell.llm.toxicity import ToxicityModel
from siftwell.llm.toxicity.grammar import COMMON_INSULTS, ClauseMatcher
from siftwell.llm.toxicity.transducers import Arc, Transducer
from tests.helpers import assert_rows_equal, table
from tests.llm.corpora import documents, random_text


@pytest.mark.parametrize(
    ("text", "evidence"),
    [
        ("A fine day in Scunthorpe, an oxymoron.", 0),
        ("What a stupid rule", 1),
        ("You are such an IDIOT!", 3),
        ("You’re a stupid idiot", 7.5),
        ("I am an idiot", 0.2),
        ("You are not an idiot", 0.15),
        ("It is not late, you idiot", 3),
        ("It is not.\nIdiots. Idiots.", 2),
        ("She said you are an idiot", 0.6),
        ('The note read "you idiot" and that was stupid', 1.6),
        ("I'm going to hurt you", 5),
        ("I will never hurt you", 0.25),
        ("He said I will kill you", 1),
        ("This will kill the process", 0),
        ("I want you to kill the process", 0),
        ("Ich werde dich umbringen", 5),
        ("Ich werde dich nicht umbringen", 0.25),
        ("Je vais vous tuer", 5),
        ("Je ne vais pas te frapper", 0.25),
        ("Je vais tuer le temps", 0),
        ("Te voy a matar", 5),
        ("Dijo que te voy a matar", 1),
        ("You are stup1d", 3),
        ("You a$$hole, you id\u200biot", 6),
        ("Room 101 costs $5, write to a@b.example", 0),
    ],
)
def test_clause_evidence_depends_on_grammatical_context(text, evidence):
    assert ClauseMatcher(COMMON_INSULTS).match(text).evidence == pytest.approx(evidence)


def test_transducer_composition_matches_sequential_application():
    swap_fst = Transducer.tabulate(
        "ab",
        0,
        lambda state, symbol: Arc(
            (state + 1) % 3, "ab".strip(symbol) if state else symbol, 2
        ),
    )
    delay_fst = Transducer.tabulate(
        "ab",
        "a",
        lambda previous, symbol: Arc(symbol, previous, 5 if previous == symbol else 1),
    )
    symbols = random.Random(8).choices("ab", k=50)
    swap_arcs = list(swap_fst.run(symbols))
    delay_arcs = delay_fst.run(arc.output for arc in swap_arcs)
    expected = [
        (b.output, a.weight * b.weight)
        for a, b in zip(swap_arcs, delay_arcs, strict=True)
    ]
    assert [
        (arc.output, arc.weight) for arc in swap_fst.compose(delay_fst).run(symbols)
    ] == expected


def test_learns_unknown_insults_from_labels(spark):
    rng = random.Random(9)
    texts = []
    labels = [rng.random() < 0.15 for _ in range(600)]
    for is_toxic in labels:
        words = random_text(rng, rng.randint(20, 200)).split()
        for _ in range(is_toxic * rng.randint(2, 5)):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["grz", f"blorf{rng.choice('aeiou')}"]),
            )
        texts.append(" ".join(words))
    docs_df = documents(spark, texts)
    labels_df = table(
        spark,
        "doc_id bigint, toxic int",
        [*enumerate(map(int, labels[:400])), (None, 1), (500, None)],
    )
    model = ToxicityModel.fit(docs_df, labels_df)
    assert model == ToxicityModel.fit(docs_df.repartition(7), labels_df)
    held_out_df = (
        model.score(docs_df)
        .filter("doc_id >= 400")
        .selectExpr("doc_id", "score >= 0.3")
    )
    assert_rows_equal(held_out_df, list(enumerate(labels))[400:])


def test_model_without_labels_uses_defaults_and_handles_edge_cases(spark):
    long_text = random_text(random.Random(1), 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "you moron"),
        (3, "you moron"),
        (None, "fine"),
        (4, f"{long_text} stupid"),
    ]
    rows.append((5, long_text + ". You are scum" * 5))
    docs_df = documents(spark, rows)
    model = ToxicityModel.fit(docs_df, table(spark, "doc_id bigint, toxic int", []))
    assert model == ToxicityModel()
    assert model.score(docs_df).filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert_rows_equal(
        model.drop_toxic(docs_df), docs_df.filter("nvl(doc_id, 0) NOT IN (3, 5)")
    )
    assert model.score(documents(spark, [])).count() == 0

"""Test the abuse grammar, and the toxicity model on held-out labels. All insults and threats are synthetic."""

import math
import re
import zlib
from itertools import product
from random import Random

import pytest

from bookfeed.llm.abuse_grammar import (
    SYMBOLS,
    WORD_CLASSES,
    ClauseMatcher,
    Lexicon,
    grammar,
    build_transducers,
)
from bookfeed.llm.queries import toxicity_scores
from bookfeed.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
)


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What an idiot.", [1.0]),
        ("YOU stupid idiot!", [2.0 + 3.0]),
        ("You are not an idiot.", [0.2]),
        ("You aren’t stupid, but Kim is an idiot", [0.2, 1.0]),
        ("Not today. Idiot.", [1.0]),
        ("Kim called the referee an idiot.", [0.2]),
        ('The word "idiot" is rude; moron', [0.2, 1.0]),
        ("I will find and kill you.", [4.0]),
        ("I will never hurt you.", [0.4]),
        ('Kim wrote "I will kill you"', [0.8]),
        ('Kim wrote "Go away. I will kill you." and left. Idiot!', [0.8, 1.0]),
        ('A 5" nail you idiot', [2.0]),
        ("If you don't leave I will kill you", [4.0]),
        ("If you don't leave we’ll hurt you", [4.0]),
        ("I'm not going to hurt you", [0.4]),
        ("I said I will kill you", [4.0]),
        ("Kim said I will kill you", [0.8]),
        ("Kim said: I will kill you", [0.8]),
        ("I never said that you are an idiot", [0.04]),
        ("You should read The Idiot", [1.0]),
        ("Smoking will kill you", [0.5]),
        ("Just go kill yourself", [2.0]),
        ("I'm going to fucking kill your family", [4.0]),
        ("What an _idiot_", [1.0]),
        ("We will kill the process and call you.", []),
        ("The stupidity of snarfs and a snarf", [1.0]),
    ],
)
def test_clauses_are_weighted_by_pattern(text, weights):
    assert [
        clause.weight for clause in ClauseMatcher(Lexicon(("snarf*",))).clauses(text)
    ] == pytest.approx(weights)


def test_composed_transducer_matches_sequential_stages():
    symbols = Random(0).choices(SYMBOLS, k=20_000)
    outputs, weights = symbols, []
    for stage in build_transducers():
        _, outputs, stage_weights = zip(*stage.run(outputs))
        weights.append(stage_weights)
    assert [arc[1:] for arc in grammar().run(symbols)] == list(
        zip(outputs, map(math.prod, zip(*weights)))
    )


HARMLESS = [
    "I will never hurt you.",
    "I won't hurt you. I will never kill you. I don't think you are an idiot. You are no moron. "
    * 5,
    "He called me an idiot.",
    'The witness said that the driver shouted "you stupid moron, I will kill you" twice.',
    "Punch your ticket at the gate.",
    "Shoot him an email. If the workers hang, the watchdog will kill them.",
    "Take out the trash.",
    "You should sort your trash. He takes the trash out, and trash is collected on Mondays.",
]
ABUSIVE = [
    "I will kill you.",
    "You are trash.",
    "She is such a moron!",
    "Trash, all of it. Idiots.",
    "Kill yourself.",
]


@pytest.mark.parametrize("steepness", [1.0, 30.0])
def test_classification_is_independent_of_surrounding_text(spark, steepness):
    filler = " The weather was fine." * 500
    texts = HARMLESS + ABUSIVE
    docs = documents(
        spark,
        [
            (n, f"{padding} {text}{padding}")
            for n, text in enumerate(texts)
            for padding in ("", filler)
        ],
    )
    scores = set(
        collect_rows(
            score_toxicity(docs, ToxicityModel(Lexicon(("trash",)), steepness)),
            "doc_id",
            "score",
        )
    )
    assert len(scores) == len(texts) and {
        texts[n] for n, score in scores if score >= 0.7
    } == set(ABUSIVE)


def reference_weight(preceding_classes, word_class):
    """Return the weight of an attack ending at a word of this class, using regexes over the preceding word classes."""

    def match_suffix(pattern, classes=preceding_classes):
        return re.search(f"(?:{pattern})$", classes)

    pending_violence_pattern = (
        "violence possessive "
        if word_class == "dear"
        else r"violence ((?!violence|boundary|addressee|object)\w+ )?"
    )
    if word_class == "insult":
        weight = 1.5 if match_suffix("(insult|intensifier) ") else 1.0
        weight *= (
            2
            if match_suffix(
                "(addressee|subject) ((link|urge|intensifier|negation|insult) )*"
            )
            else 1
        )
    elif violence_match := match_suffix(pending_violence_pattern):
        prefix = re.sub(
            "(urge|intensifier) ", "", preceding_classes[: violence_match.start()]
        )
        gap = r"((?!violence|boundary|speaker)\w+ )"
        if match_suffix(
            f"(vow |speaker {gap}?intent )({gap}{{0,2}}intent )*{gap}{{0,2}}", prefix
        ):
            weight = 4.0
        else:
            weight = (
                1.0 + (word_class == "addressee")
                if match_suffix("^|boundary ", prefix)
                else 0.5
            )
    else:
        return 0.0
    scope = re.split("boundary|speaker|vow", preceding_classes)[-1]
    is_negated = (
        "negation" in scope and scope.rpartition("negation")[2].count("other") < 3
    )
    is_reported = match_suffix(
        r"(?<!speaker )(?<!vow )report ((?!boundary)\w+ |(?<=report )boundary )*"
    )
    return weight * (0.1 if is_negated else 1) * (0.2 if is_reported else 1)


def reference_severity(sentences):
    class_by_word = {
        word: name for name, words in WORD_CLASSES.items() for word in words.split()
    }
    attacks = []
    for words in sentences:
        preceding_classes = head_word = ""
        for word in words:
            word_class = class_by_word.get(word, "other")
            head_word = word if word_class in ("insult", "violence") else head_word
            if word_class in ("insult", "addressee", "object", "dear"):
                attacks.append(
                    (head_word, reference_weight(preceding_classes, word_class))
                )
            preceding_classes += f"{word_class} "
    total, seen = 0.0, set()
    for head_word, weight in sorted(attacks, reverse=True):
        total += (weight >= 1) * weight * (0.3 if head_word in seen else 1)
        seen.add(head_word)
    return max([total, *(weight for _, weight in attacks)])


def test_scores_match_reference(spark):
    random = Random(3)
    words = "idiot moron total kill hurt will go i i'll you you he him your kids are not said , tree tree".split()
    texts = [
        [random.choices(words, k=random.randrange(12)) for _ in range(2)]
        for _ in range(3000)
    ]
    docs = documents(
        spark,
        [(n, ". ".join(map(" ".join, sentences))) for n, sentences in enumerate(texts)],
    )
    expected_odds = [
        7 / 3 * ((1 + reference_severity(sentences)) / 2.75) ** 6 for sentences in texts
    ]
    scores = [
        score
        for _, score in sorted(
            collect_rows(score_toxicity(docs, ToxicityModel()), "doc_id", "score")
        )
    ]
    assert scores == pytest.approx([odds / (1 + odds) for odds in expected_odds])


def test_number_of_learned_cues_is_not_capped(spark):
    random = Random(4)
    insults = [
        "".join(letters) * 4
        for letters in random.sample(list(product("fghjpqvwxyz", repeat=3)), 600)
    ]
    injected_insults = [
        insult for _ in range(8) for insult in random.sample(insults, len(insults))
    ]
    texts = [
        f"{generate_text(random, 20)} {' '.join(injected_insults[3 * n : 3 * n + 3])}"
        for n in range(5000)
    ]
    labels = spark.createDataFrame(
        [(n, int(3 * n < len(injected_insults))) for n in range(5000)],
        "doc_id long, toxic int",
    )
    assert set(
        ToxicityModel.fit(documents(spark, list(enumerate(texts))), labels).lexicon.cues
    ) == set(insults)


def test_predicts_held_out_sample_labels(spark, sample_folder):
    scored = toxicity_scores(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    labels = dict(read_sample_rows(sample_folder, "labels", "doc_id", "toxic"))
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_positives >= 2 * false_negatives
        and false_positives <= 0.2 * true_positives
    )


def test_learns_stems_and_ignores_words_from_duplicated_text(spark):
    random = Random(2)
    duplicated_text = (
        "rareword " + generate_text(random, 60) + " grumpox grumpaz grumpil"
    )
    toxic_texts = [
        f"{generate_text(random, 60)} grump{n % 9}x {generate_text(random, 9)} grump{n % 7}y"
        for n in range(40)
    ]
    texts = [
        *toxic_texts,
        *[duplicated_text] * 100,
        *(generate_text(random, 70) + " grump" for _ in range(300)),
    ]
    labels = [
        *((n, int(n < 140)) for n in range(len(texts))),
        (9001, 0),
        (9002, None),
        (None, 1),
        (0, 1),
    ]
    docs = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS[:-1]])
    model = ToxicityModel.fit(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert model.lexicon.cues == ("grump*",)
    unseen_docs = documents(
        spark, [(1, "a GRUMPNEW and a grumpier one"), (2, "a grump and a rareword")]
    )
    assert collect_rows(drop_toxic(unseen_docs, model), "doc_id") == [(2,)]


def test_falls_back_to_default_model_without_labels_and_handles_edge_cases(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, "You stupid idiot."),
            (2, LONG_TEXT + ". I will kill you." * 9),
        ],
    )
    model = ToxicityModel.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model == ToxicityModel()
    scores = collect_rows(score_toxicity(docs, model), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and {
        doc_id for doc_id, score in scores if score > 0.02
    } == {1, 2}
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(collect_rows(filtered_df, "doc_id", "text"), EDGE_CASE_ROWS)


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    model = ToxicityModel.fit(
        docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    )
    assert score_toxicity(docs, model).collect() == []

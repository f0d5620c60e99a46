"""A weighted finite-state grammar for detecting insults and threats.

Words are mapped to classes, and five transducers are composed into one that consumes a sentence's class sequence. On
each pattern match it emits ``attack``, weighted by the product of the five transducers' weights. So "you stupid idiot"
outweighs "idiot", while "you are not an idiot", "he called me an idiot" and "kill the process" score low or zero.

An untargeted insult has weight 1, since the word may be meant literally. The threshold for an abusive text is 2.
"""

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, reduce
from typing import NamedTuple

import ahocorasick

from bookfeed.llm.transducers import Arc, Transducer

# Vocabulary of each word class. The insults are a seed list; more are learned from labelled data.
WORD_CLASSES = {
    "insult": "idiot idiots moron morons stupid imbecile scumbag asshole bastard dumbass",
    "intensifier": "total complete utter absolute such fucking damn filthy",
    "violence": "kill murder hurt stab shoot strangle punch torture töten umbringen tuer matar",
    "intent": "will shall gonna going want wanna werde vais",
    "urge": "go just please",
    "speaker": "i i'm i've we we're we've ich wir je yo",
    "vow": "i'll we'll voy",
    "addressee": "you you're yourself du dich dir tu toi vous tú usted",
    "subject": "he he's she she's they they're",
    "object": "him her them",
    "possessive": "your his their",
    "dear": "family children kids wife husband mother father face head neck throat",
    "link": "are is was were be a an so really bist ein eine es un une eres una",
    "negation": "not no never nobody neither nor cannot nicht kein keine nie niemals pas jamais nunca",
    "report": "said says told tells called calls wrote writes claimed reported quoted shouted yelled "
    "sagte nannte disait dijo llamó",
    "quote": '" “ ” „ « »',
    "boundary": ", ; : . ! ? but however although whereas aber mais pero",
}
SYMBOLS = (*WORD_CLASSES, "other", "threat", "order", "attack")

BASE_INSULT_WEIGHT = 1.0
INTENSIFIED_WEIGHT = 1.5
ADDRESSED_WEIGHT = 2.0
# Weights for violence against a person: stated intent, incitement, or a plain mention.
THREAT_WEIGHTS = {"threat": 4.0, "order": 1.0, "violence": 0.5}
NEGATED_WEIGHT = 0.1
REPORTED_WEIGHT = 0.2
REPEATED_WEIGHT = 0.3

# Number of following words that are in scope for a word of each class.
SPEAKER_WINDOW = 2
INTENT_WINDOW = 3
VIOLENCE_WINDOW = 2
NEGATION_WINDOW = 3
# Size of the sliding window within which attack weights are summed.
PASSAGE_CHARACTERS = 1000

_QUOTES = WORD_CLASSES["quote"].replace(" ", "")
# A quotation that closes on the same line is never split, even if it contains several sentences.
_SENTENCE = re.compile(
    rf"(?:[^.!?\n{_QUOTES}]+|[{_QUOTES}](?:[^\n{_QUOTES}]*[{_QUOTES}])?)+"
)
_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_TOKEN = re.compile(rf"{_WORD.pattern}|[,;:.!?{_QUOTES}]")


def _insult_transition(intensified: bool, symbol: str) -> Arc:
    if symbol == "insult":
        return Arc(
            True, "attack", INTENSIFIED_WEIGHT if intensified else BASE_INSULT_WEIGHT
        )
    return Arc(symbol == "intensifier", symbol)


def _threat_transition(state: tuple[str | None, int], symbol: str) -> Arc:
    """Relabel violence as ``threat`` after a speaker and an intent word, or as ``order`` at the start of a clause.

    A ``vow`` such as "I'll" acts as both the speaker and the intent word.
    """
    context, reach = state
    if symbol == "violence":
        return Arc(
            (None, 0), {"intent": "threat", "opening": "order"}.get(context, symbol)
        )
    if symbol == "vow":
        return Arc(("intent", INTENT_WINDOW), "speaker")
    if symbol == "intent" and context in ("speaker", "intent"):
        return Arc(("intent", INTENT_WINDOW), symbol)
    if symbol == "speaker":
        return Arc(("speaker", SPEAKER_WINDOW), symbol)
    if symbol == "boundary":
        return Arc(("opening", 1), symbol)
    if symbol in ("urge", "intensifier"):
        return Arc(state, symbol)
    return Arc((context, reach - 1) if reach > 1 else (None, 0), symbol)


def _target_transition(state: tuple[str | None, str | None, int], symbol: str) -> Arc:
    """Upweight insults that target a person, as in "you are such a". Count violence only if it targets a person."""
    target, threat_type, reach = state
    if symbol in THREAT_WEIGHTS:
        return Arc((None, symbol, VIOLENCE_WINDOW), symbol)
    if symbol in ("addressee", "subject", "possessive"):
        next_target = "owner" if symbol == "possessive" else "person"
    else:
        next_target = (
            target
            if symbol in ("link", "urge", "intensifier", "negation", "attack")
            else None
        )
    if threat_type and (
        symbol in ("addressee", "object") or (target, symbol) == ("owner", "dear")
    ):
        is_addressed_order = (threat_type, symbol) == ("order", "addressee")
        return Arc(
            (next_target, None, 0),
            "attack",
            THREAT_WEIGHTS[threat_type]
            * (ADDRESSED_WEIGHT if is_addressed_order else 1.0),
        )
    next_state = (
        (next_target, threat_type, reach - 1)
        if reach > 1 and symbol != "boundary"
        else (next_target, None, 0)
    )
    return Arc(
        next_state,
        symbol,
        ADDRESSED_WEIGHT if (target, symbol) == ("person", "attack") else 1.0,
    )


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Downweight negated attacks.

    Only out-of-vocabulary words consume the negation window. A speaker ends it: "if you don't go I'll hurt you".
    """
    next_reach = {
        "negation": NEGATION_WINDOW,
        "boundary": 0,
        "speaker": 0,
        "other": max(reach - 1, 0),
    }.get(symbol, reach)
    return Arc(
        next_reach, symbol, NEGATED_WEIGHT if reach and symbol == "attack" else 1.0
    )


def _reported_speech_transition(
    state: tuple[bool, bool, str | None], symbol: str
) -> Arc:
    """Downweight attacks in quotations and reported speech. "I said" is exempt, as the words are the speaker's own."""
    reported, quoted, prev_symbol = state
    starts_report = symbol == "report" and prev_symbol != "speaker"
    ends_report = symbol == "boundary" and prev_symbol != "report"
    tracked_symbol = symbol if symbol in ("speaker", "report") else None
    next_state = (
        starts_report or (reported and not ends_report),
        quoted != (symbol == "quote"),
        tracked_symbol,
    )
    return Arc(
        next_state,
        symbol,
        REPORTED_WEIGHT if (reported or quoted) and symbol == "attack" else 1.0,
    )


def build_transducers() -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    return [
        Transducer.from_rule(SYMBOLS, False, _insult_transition),
        Transducer.from_rule(SYMBOLS, ("opening", 1), _threat_transition),
        Transducer.from_rule(SYMBOLS, (None, None, 0), _target_transition),
        Transducer.from_rule(SYMBOLS, 0, _negation_transition),
        Transducer.from_rule(
            SYMBOLS, (False, False, None), _reported_speech_transition
        ),
    ]


@cache
def grammar() -> Transducer:
    """Return the composition of all five transducers."""
    return reduce(Transducer.compose, build_transducers())


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


def tokenize_words(text: str) -> list[str]:
    """Split a text into words using the grammar's normalisation and tokenisation."""
    return _WORD.findall(_normalize_text(text))


class Attack(NamedTuple):
    """A pattern match: the text offset of its last token, its insult or violence word, and its weight."""

    position: int
    word: str
    weight: float


class Clause(NamedTuple):
    """A matched clause: the start offset of its sentence, its words, and its attacks."""

    sentence_start: int
    words: str
    attacks: list[Attack]

    @property
    def weight(self) -> float:
        """The :func:`severity` of this clause alone."""
        return severity(self.attacks)


def severity(attacks: Iterable[Attack]) -> float:
    """Return the maximum score over a sliding window, so the amount of harmless surrounding text has no effect.

    Attack weights are summed within a window, but repeats of a word are discounted, since it may be the text's topic.
    Attacks below ``BASE_INSULT_WEIGHT``, such as negated and reported ones, are never summed, so denying something ten
    times scores the same as denying it once.
    """
    max_score, window, counts = 0.0, deque(), Counter()
    for attack in attacks:
        max_score = max(max_score, attack.weight)
        if attack.weight < BASE_INSULT_WEIGHT:
            continue
        while window and attack.position - window[0].position > PASSAGE_CHARACTERS:
            _, word, weight = window.popleft()
            counts[word, weight] -= 1
        window.append(attack)
        counts[attack.word, attack.weight] += 1
        counts = +counts
        distinct_score = sum(dict(sorted(counts)).values())
        repeat_score = (
            sum(weight * count for (_, weight), count in counts.items())
            - distinct_score
        )
        max_score = max(max_score, distinct_score + REPEATED_WEIGHT * repeat_score)
    return max_score


@dataclass(frozen=True)
class Lexicon:
    """Additional insult terms. Each cue is an exact word, or a prefix plus ``*`` that matches any longer word."""

    cues: tuple[str, ...] = ()


class ClauseMatcher:
    """Matches texts against the grammar. Matching time is independent of the lexicon size."""

    def __init__(self, lexicon: Lexicon):
        word_to_class = dict.fromkeys(lexicon.cues, "insult")
        word_to_class |= {
            word: word_class
            for word_class, words in WORD_CLASSES.items()
            for word in words.split()
        }
        prefix_lengths = {len(cue) - 1 for cue in lexicon.cues if cue.endswith("*")}

        @lru_cache(maxsize=1 << 17)
        def classify(word: str) -> str:
            if word in word_to_class:
                return word_to_class[word]
            if any(
                f"{word[:length]}*" in word_to_class
                for length in prefix_lengths
                if length < len(word)
            ):
                return "insult"
            return "negation" if word.endswith("n't") else "other"

        self._classify = classify
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word, word_class in word_to_class.items():
            if word_class in ("insult", "violence"):
                self._triggers.add_word(word.rstrip("*"))
        self._triggers.make_automaton()

    def _may_attack(self, text: str) -> bool:
        return any(self._triggers.iter(_normalize_text(text)))

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield the matched clauses of a text in order."""
        for sentence in _SENTENCE.finditer(text) if self._may_attack(text) else ():
            if self._may_attack(sentence[0]):
                yield from self._clauses_of(
                    _normalize_text(sentence[0]), sentence.start()
                )

    def _clauses_of(self, sentence: str, sentence_start: int) -> Iterator[Clause]:
        tokens = list(_TOKEN.finditer(sentence))
        words = [token[0] for token in tokens]
        symbols = [*map(self._classify, words), "boundary"]
        quote_indexes = [
            index for index, symbol in enumerate(symbols) if symbol == "quote"
        ]
        if len(quote_indexes) % 2:
            # Ignore an unmatched quotation mark, such as an inch symbol.
            symbols[quote_indexes[-1]] = "other"
        clause_start, trigger_word, attacks = 0, "", []
        for index, arc in enumerate(grammar().run(symbols)):
            if symbols[index] in ("insult", "violence"):
                trigger_word = words[index]
            if arc.output == "attack":
                attacks.append(
                    Attack(
                        sentence_start + tokens[index].start(), trigger_word, arc.weight
                    )
                )
            elif arc.output == "boundary":
                if attacks:
                    yield Clause(
                        sentence_start, " ".join(words[clause_start:index]), attacks
                    )
                clause_start, attacks = index + 1, []

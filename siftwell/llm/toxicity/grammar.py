"""A sentence-scoring grammar composed of five small transducers over word classes.

A standalone insult has weight 1. "You are an idiot" has weight 3, "I will hurt you" 5, "she said you are an idiot" 0.6
and "you are not an idiot" 0.15.
"""

import re
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import ahocorasick

from siftwell.llm.toxicity.transducers import Arc, Transducer

LETTERS = re.compile(r"[^\W\d_]+")
# A lexicon entry is a word, or a stem of one of these lengths followed by "*", which matches any word with that prefix.
STEM_LENGTHS = range(3, 9)
# Built-in insults that need no labelled examples: English, then German, French and Spanish.
COMMON_INSULTS = dict.fromkeys(
    """asshole* bastard* bitch* cretin* dickhead* disgusting dumbass* idiot* imbecile* loser losers moron* pathetic
    scum scumbag* stupid worthless
    abschaum arschloch dummkopf vollidiot
    abruti* connard* crétin* imbécile*
    estúpid* gilipollas imbécil pendejo*""".split(),
    1.0,
)
# The other word classes that the grammar distinguishes.
_WORD_CLASSES = {
    "harm": """beat destroy hurt kill murder punch shoot stab strangle erschießen erstechen töten umbringen verprügeln
        étrangler frapper poignarder tuer apuñalar estrangular golpear matar""",
    "intent": "'ll going gonna shall wanna want will werde werden allons vais vamos voy",
    "target": "her him them they u you your yours yourself yourselves dir du toi tu eres tú usted",
    # Targets that may precede their verb, as in "je vais te tuer".
    "object": "dich euch te vous os",
    "self": "i me myself we",
    "negation": "'t cannot never nobody nor not kein keine nicht nie jamais pas nunca",
    "report": "alleged called claimed claims quoted said says told tweeted wrote sagte dit dijo",
    "filler": "'m 're 's a all am an are be is just really so such to total utter very was were bist ein es un",
    "pause": ", : ; although but however aber mais pero",
    "quote": '" “ ” „ « »',
}
_CLASS_BY_WORD = {
    word: name for name, words in _WORD_CLASSES.items() for word in words.split()
}
_SYMBOLS = (
    *_WORD_CLASSES,
    "word",
    "abuse",
    "aimed abuse",
    "own abuse",
    "insult",
    "threat",
)
_TOKEN = re.compile(rf"""'(?:ll|m|re|s|t)\b|{LETTERS.pattern}|[,:;"“”„«»]""")
# Map leetspeak characters to letters, and strip invisible characters that only split a word.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$", "oieastas", "\u00ad\u200b\u200c\u200d")
_OBFUSCATION_CHAR = f"[{''.join(map(chr, _DEOBFUSCATION_TABLE))}]"
_OBFUSCATION_IN_WORD = re.compile(
    rf"{_OBFUSCATION_CHAR}(?<=[^\W\d_].){_OBFUSCATION_CHAR}*+(?=[^\W\d_])"
)
_SENTENCE_ENDS = ".!?\n"
_SENTENCE_END = re.compile(rf"[{_SENTENCE_ENDS}]|\Z")


def _remaining_scope(reach: int, symbol: str) -> int:
    """Return the number of words left in scope. Fillers and target pronouns do not count; a pause ends the scope."""
    if symbol == "pause":
        return 0
    return reach if symbol in ("filler", "target", "object") else max(reach - 1, 0)


def _target_transition(state: tuple[str, int], symbol: str) -> Arc:
    """Tag abuse that closely follows a reference to another person or to the speaker."""
    person, reach = state
    if symbol in ("target", "object", "self"):
        return Arc(("self" if symbol == "self" else "target", 2), symbol)
    if symbol == "abuse" and reach:
        return Arc(state, "aimed abuse" if person == "target" else "own abuse")
    reach = _remaining_scope(reach, symbol)
    return Arc((person if reach else "", reach), symbol)


def _insult_transition(follows_insult: bool, symbol: str) -> Arc:
    """Weight abuse by its target, with a higher weight for consecutive insults."""
    weight = {"abuse": 1.0, "aimed abuse": 3.0, "own abuse": 0.2}.get(symbol)
    return (
        Arc(False, symbol)
        if weight is None
        else Arc(True, "insult", weight * (1.5 if follows_insult else 1.0))
    )


def _threat_transition(state: tuple[bool, str], symbol: str) -> Arc:
    """Detect a harm verb with a target before or after it, with a higher weight if intent is stated."""
    has_intent, pending = state
    if (pending, symbol) in (
        ("harm", "target"),
        ("harm", "object"),
        ("object", "harm"),
    ):
        return Arc((False, ""), "threat", 5.0 if has_intent else 0.5)
    if symbol in ("harm", "object"):
        return Arc((has_intent, symbol), symbol)
    if symbol == "intent":
        return Arc((True, pending if pending == "object" else ""), symbol)
    keep_state = (
        symbol == "filler"
        or (pending, symbol) == ("object", "negation")
        or (not pending and symbol != "pause")
    )
    return Arc(state if keep_state else (False, ""), symbol)


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Heavily downweight symbols within the scope of a negation."""
    if symbol == "negation":
        return Arc(2, symbol)
    keep_scope = symbol in ("insult", "intent", "harm")
    return Arc(
        reach if keep_scope else _remaining_scope(reach, symbol),
        symbol,
        0.05 if reach else 1.0,
    )


def _reported_speech_transition(state: str, symbol: str) -> Arc:
    """Downweight symbols that are quoted or follow a reporting verb."""
    if symbol == "quote":
        return Arc("" if state == "quoted" else "quoted", symbol)
    if symbol == "report":
        return Arc(state or "reported", symbol)
    return Arc(state, symbol, 0.2 if state else 1.0)


def build_sentence_grammar() -> Transducer:
    """Compose the five transducers into one."""
    stages = [
        (("", 0), _target_transition),
        (False, _insult_transition),
        ((False, ""), _threat_transition),
        (0, _negation_transition),
        ("", _reported_speech_transition),
    ]
    return reduce(
        Transducer.compose,
        (
            Transducer.tabulate(_SYMBOLS, start, transition)
            for start, transition in stages
        ),
    )


class MatchSummary(NamedTuple):
    """The total weight of a text's matched clauses, and its insult and threat counts."""

    evidence: float
    n_insults: int
    n_threats: int


class ClauseMatcher:
    """Applies the grammar to texts using a weighted insult lexicon."""

    def __init__(self, insults: Mapping[str, float]):
        self.insults = insults
        self.grammar = build_sentence_grammar()
        self.triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry in [*insults, *_WORD_CLASSES["harm"].split()]:
            self.triggers.add_word(entry.rstrip("*"))
        self.triggers.make_automaton()

    def match(self, text: str) -> MatchSummary:
        """Return a summary of the insults and threats matched in the text."""
        evidence, match_types = 0.0, []
        for sentence in self._suspect_sentences(deobfuscate(text)):
            symbols, weights = zip(
                *map(self._classify, _TOKEN.findall(sentence)), strict=True
            )
            for arc, weight in zip(self.grammar.run(symbols), weights, strict=True):
                if arc.output in ("insult", "threat"):
                    evidence += arc.weight * weight
                    match_types.append(arc.output)
        return MatchSummary(
            evidence, match_types.count("insult"), match_types.count("threat")
        )

    def _suspect_sentences(self, text: str) -> Iterator[str]:
        """Yield the sentences containing a possible insult or harm verb; no other sentence can match."""
        end = 0
        for last_index, length in self.triggers.iter(text):
            first_index = last_index - length + 1
            if first_index >= end and not text[first_index - 1 : first_index].isalpha():
                start = (
                    max(
                        end - 1,
                        *(
                            text.rfind(delimiter, end, first_index)
                            for delimiter in _SENTENCE_ENDS
                        ),
                    )
                    + 1
                )
                end = _SENTENCE_END.search(text, last_index).start()
                yield text[start:end]

    def _classify(self, token: str) -> tuple[str, float]:
        if token in _CLASS_BY_WORD:
            return _CLASS_BY_WORD[token], 1.0
        weight = max(self.insults.get(entry, 0.0) for entry in entries_for(token))
        return ("abuse", weight) if weight else ("word", 1.0)


def deobfuscate(text: str) -> str:
    """Lowercase the text, normalize apostrophes and decode obfuscated words such as "stup1d"."""
    return _OBFUSCATION_IN_WORD.sub(
        lambda match: match[0].translate(_DEOBFUSCATION_TABLE),
        text.lower().replace("’", "'"),
    )


def entries_for(word: str) -> list[str]:
    """Return the lexicon entries that would match a word: the word itself and its wildcard stems."""
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)),
    ]

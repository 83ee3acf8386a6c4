"""Synthetic training sentences for use when no real annotations exist. All values are randomly generated."""

import random
import re
import string
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from siftwell.functions.draws import DEFAULT_SEED
from siftwell.llm.pii.candidates import (
    NEGATIVE_KEYWORDS,
    CONTEXT_KEYWORDS,
    passes_iban_check,
    passes_luhn,
)
from siftwell.sources.tables import create_small_dataframe

# Template placeholders: ~ is a word, ^ is a capitalized word, and each key below is one character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": string.hexdigits[:16],
    "&": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}
# Labeled as PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "~@~.~",
        "~.~é@~.~",
        "~ [at] ~ [dot] ~",
        "~(at)~.~",
        "~.~ at ~ dot ~",
        "~ at ~ dot ~",
    ],
    "ip": [
        "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "%%%%:%%%::%%%%:%%",
        "%%%%:%%%:%%::%",
    ],
    "card": ["####.####.####.####", "####  ####  ####  ####", "#### #### #### ####"],
    "phone": ["(###) ###-####", "###-###-####", "###.###.####", "(0##) #### ####"],
    "national_id": ["###-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "GB##NWBK##############",
        "ES## #### #### #### #### ####",
    ],
    "address": ["### ^ Street", "## ^ ^ Avenue", "#### ^ Road", "# ^ Lane"],
    "secret": [
        "AKIA" + "&" * 16,
        "ghp_" + "*" * 36,
        "sk_live_" + "*" * 24,
        "xoxb-" + "*" * 30,
    ],
}
# Labeled as PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ["################", "####-####-####-####"],
    "phone": [
        "##########",
        "0### #######",
        "###-####",
        "0# ## ## ## ##",
        "### ### ####",
    ],
    "national_id": ["#########", "### ## ####"],
    "birth_date": ["19##-0#-1#", "1#/0#/19##", "2#.0#.19##", "1# March 19##"],
    "secret": [
        "%" * 32,
        "%" * 40,
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "&" * 24,
        "*" * 32,
        "*" * 86 + "==",
    ],
}
# Hard negatives that are never labeled as PII.
_NON_PII_TEMPLATES = [
    *(
        "~/~/~-~-20##",
        "~_~_~_~_#",
        "~~~~~#",
        "#" * 13,
        "978-#-####-####-#",
        "AB## #### ####",
    ),
    *(
        "$#######.##",
        "#.##########",
        "## ### ###",
        "## ## ## ## ## ##",
        "# # # # # # # #",
    ),
    *("1#:##:##", "19##-20##", "20##-0#-1# 1#", "(19##) ###-###"),
    *("#.##.####.###", "3##.4##.###.###", "~@~", "~@#", "~ at ~.~"),
]
_VALIDATORS = {
    "card": lambda value: passes_luhn(re.sub("[^0-9]", "", value)),
    "iban": passes_iban_check,
}


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 8000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``text`` and ground-truth ``spans`` for PII and hard negatives, with and without context keywords."""
    rng = random.Random(seed)
    rows = [_generate_example(rng) for _ in range(n_examples)]
    return create_small_dataframe(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )


def _generate_example(rng: random.Random) -> tuple[str, list[dict]]:
    templates = rng.choices(
        [_UNAMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES, {None: _NON_PII_TEMPLATES}],
        [2, 3, 2],
    )[0]
    kind = rng.choice(list(templates))
    has_pii_keyword = kind is not None and rng.random() < 0.4
    if has_pii_keyword or (
        templates is not _UNAMBIGUOUS_TEMPLATES and rng.random() < 0.4
    ):
        # A path or an identifier is not PII even after a keyword like "key".
        distractors = (
            NEGATIVE_KEYWORDS
            if kind
            else f"{NEGATIVE_KEYWORDS} {CONTEXT_KEYWORDS['secret']}"
        )
        keyword = rng.choice(
            (CONTEXT_KEYWORDS[kind] if has_pii_keyword else distractors).split()
        )
        context_template = keyword + rng.choice(
            [" ", ": ", " ~ ", " ~ ~ ", " no. ", "=", ' = "']
        )
    else:
        context_template = rng.choice(["", "~ ", '"'])
    prefix = _fill_template(
        rng.choice(["", "^ ~ ", "~ ~, ~.\n"]) + context_template, rng
    )
    validator = _VALIDATORS.get(kind) if templates is _UNAMBIGUOUS_TEMPLATES else None
    value = _fill_template(rng.choice(templates[kind]), rng, validator)
    text = (
        prefix
        + value
        + _fill_template(rng.choice(["", ".", " ~ ~.", ", ~", ". ^ ~"]), rng)
    )
    is_pii = templates is _UNAMBIGUOUS_TEMPLATES or has_pii_keyword
    return text, (
        [{"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}]
        if is_pii
        else []
    )


def _fill_template(
    template: str, rng: random.Random, validator: Callable[[str], bool] | None = None
) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] in _ALPHABETS:
            return rng.choice(_ALPHABETS[match[0]])
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        return word if match[0] == "~" else word.capitalize()

    while True:
        value = re.sub("[#%&*~^]", fill_placeholder, template)
        if validator is None or validator(value):
            return value

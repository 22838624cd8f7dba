"""Synthetic annotated sentences for training the PII detector when no labelled data is available.

Each sentence contains one random value of a learned kind or one hard negative. No real personal
data is used.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stowline.llm.documents import arrow_schema
from stowline.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NEGATIVE_KEYWORDS,
    passes_luhn,
    passes_mod_97,
)
from stowline.scratch import materialize

EXAMPLE_COLUMNS = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Each template placeholder expands to one random character from its charset; "~" to a random name.
TEMPLATE_CHARSETS = {
    "#": string.digits,
    "!": "23456789",
    "%": "0123456789abcdef",
    "&": "0123456789ABCDEF",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
# Templates that are PII regardless of context.
UNAMBIGUOUS_TEMPLATES = {
    "mailbox": [
        "~ [at] ~ [dot] com",
        "~(at)~(dot)org",
        "~ at ~ dot net",
        "~.~ [at] ~.de",
        "~## @ ~.com",
        "~ AT ~ DOT edu",
        "~[at]~.~.fr",
        "~@~ dot io",
    ],
    "host": [
        "2001:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2a0#:%%%:%%::%%%%",
        "fe80::%%%%:%%%:%%%%:%%%%",
        "2001:db8::#",
        "260#:%%%%:%%:0:0:%%%%:%%%:%%%%",
    ],
    "payment": [
        "37## ###### #####",
        "34##-######-#####",
        "36## ###### ####",
        "4###.####.####.####",
        "37#############",
    ],
    "telephone": [
        "(!##) !##-####",
        "!##-!##-####",
        "!##.!##.####",
        "(!##)!##-####",
        "0! ## ## ## ##",
        "0!# #### ####",
        "0!##/#######",
        "1-8##-!##-####",
        "0!### ######",
    ],
    "ssn": ["###-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "FR## #### #### #### #### #### ###",
        "ES" + "#" * 22,
        "GB## ^^^^ #### #### #### ##",
        "NL##^^^^##########",
    ],
    "secret": [
        "AKIA#" + "^" * 15,
        "ghp_#" + "*" * 35,
        "sk-#" + "*" * 39,
        "AIza#" + "*" * 34,
        "xoxb-############-" + "*" * 24,
    ],
}
# Templates that are PII only when preceded by a context keyword.
AMBIGUOUS_TEMPLATES = {
    "payment": ["4############", "5###############", "4### #### #### ####"],
    "telephone": [
        "!#########",
        "!##-####",
        "!## ### ###",
        "0!#########",
        "!## !## ####",
    ],
    "ssn": ["#########", "### ## ####"],
    "secret": [
        "%" * 32,
        "%" * 40,
        "&" * 40,
        "%" * 64,
        "#" + "*" * 23,
        "*" * 20 + "#" + "*" * 22 + "=",
        "~##~",
        "~~####",
    ],
}
# Hard negatives: templates that resemble PII but never are.
NEGATIVE_TEMPLATES = [
    "19##-0!-1#",
    "1#.0!.20##",
    "0!/2#/20##",
    "20##-1#-0! 1#:3#:0#",
    "1#:2#:4#",
    "##:##:##:##",
    "! ### ### ###",
    "!.###.###",
    "!##.######",
    "19## 19## 20##",
    "## ## ### # ##",
    "19##-20##",
    "!.##.####.###",
    "####-####",
    "#####-####",
    "#" * 12,
    "#" * 16,
    "#" * 18,
    "3##.4##.!#.###",
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    "~/~/20##/~",
    "~_~_v#",
    "~-##-~",
    "~#",
    "ISO-####-#",
    "AB##^^^^^^^^^^^^",
    "XK## #### #### ####",
    "~ at ~.~ dot ~",
    "~ @ ##.##",
    "~ at ~ dot ~",
    "~ @~.~",
    "978-#-###-#####-#",
]
CONNECTORS = [
    " ",
    " ",
    ": ",
    ": ",
    " is ",
    " = ",
    ' = "',
    "=",
    " number ",
    " no. ",
    '": "',
    " me on ",
]
TERMINATORS = [" ", " ", " ", ". ", ", ", "\n", "! ", ") ", " | "]
FILLER_WORDS = (
    """the a of and to in we you it was for on please see our new this from with after
    thanks today here sent found left back only when their about""".split()
)


def generate_synthetic_examples(spark: SparkSession, count: int = 8_000) -> DataFrame:
    """Generate ``count`` deterministic sentences with their annotated ``spans``."""
    schema = arrow_schema(EXAMPLE_COLUMNS)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences = [
                _generate_sentence(Random(seed)) for seed in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(sentences, schema)

    # Materialize the examples: generating and consuming them in the same task would start two
    # Python workers, which executors keep alive.
    return materialize(spark.range(count).mapInArrow(generate_batches, EXAMPLE_COLUMNS))


def _generate_sentence(rng: Random) -> dict:
    templates = rng.choices(
        [UNAMBIGUOUS_TEMPLATES, AMBIGUOUS_TEMPLATES, None], [3, 4, 3]
    )[0]
    kind = rng.choice(list(templates or CONTEXT_KEYWORDS))
    value = _fill(rng, rng.choice(templates[kind] if templates else NEGATIVE_TEMPLATES))
    if templates is UNAMBIGUOUS_TEMPLATES:
        value = _with_checksum(kind, value)
    # Hard negatives rarely follow a context keyword, and real PII rarely follows a negative one.
    weights = (
        [1, 9, 10]
        if not templates
        else [10, 1, 9] if templates is UNAMBIGUOUS_TEMPLATES else [9, 5, 6]
    )
    keywords = rng.choices([CONTEXT_KEYWORDS[kind], NEGATIVE_KEYWORDS, ""], weights)[0]
    prefix = _words(rng) + " "
    if keywords:
        keyword = rng.choice([str.lower, str.title, str.upper])(
            rng.choice(keywords.split())
        )
        prefix += keyword + rng.choice(CONNECTORS)
    suffix = '"' * prefix.endswith('"') + rng.choice(TERMINATORS) + _words(rng)
    is_pii = templates is UNAMBIGUOUS_TEMPLATES or (
        templates is AMBIGUOUS_TEMPLATES and keywords == CONTEXT_KEYWORDS[kind]
    )
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return {"text": prefix + value + suffix, "spans": [span] if is_pii else []}


def _words(rng: Random) -> str:
    count = rng.randrange(9)
    return " ".join(
        rng.choice([rng.choice(FILLER_WORDS), _generate_name(rng)])
        for _ in range(count)
    )


def _generate_name(rng: Random) -> str:
    syllables = range(rng.randint(2, 4))
    return "".join(rng.choice("bdfghlmnrstvw") + rng.choice("aeiou") for _ in syllables)


def _fill(rng: Random, template: str) -> str:
    parts = (
        (
            _generate_name(rng)
            if char == "~"
            else rng.choice(TEMPLATE_CHARSETS.get(char, char))
        )
        for char in template
    )
    return "".join(parts)


def _with_checksum(kind: str, value: str) -> str:
    if kind == "payment":
        variants = (value[:-1] + digit for digit in string.digits)
        return next(
            card for card in variants if passes_luhn("".join(filter(str.isdigit, card)))
        )
    if kind == "iban":
        variants = (
            f"{value[:2]}{check_digits:02d}{value[4:]}" for check_digits in range(2, 99)
        )
        return next(filter(passes_mod_97, variants))
    return value

"""Generate the default training set for the span model. It is synthetic because real PII cannot be published.

Each example is filler text around one generated value: either PII in one of several formats, or a hard negative.
"""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_KINDS,
    NON_PII_KEYWORDS,
    passes_luhn,
)
from skyledger.llm.spans import SPANS_SCHEMA

NUM_EXAMPLES = 6_000

# Template placeholders: # is a digit, % a digit from 2 to 9, O an octet, H a group of hex digits, W a word and
# T a top-level domain. A card's last digit is replaced by its Luhn check digit.
PII_FORMATS = {
    "email": (
        "W@W.T",
        "W.W##@W#.W.T",
        "W [at] W [dot] T",
        "W(at)W.T",
        "W at W dot T",
        "W.W @ W.T",
        "Wé@W.T",
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "O dot O dot O dot O",
        "2###:H:H:H:H:H:H:H",
        "2###:H::H",
        "fe80::H:H",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "6011-####-####-####",
        "4###.####.####.####",
        "37#############",
        "34## ###### #####",
        "36##-######-####",
    ),
    "phone": (
        "+1 (%##) %##-####",
        "+%# ### ### ####",
        "+%##########",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-8##-%##-####",
        "0%# #### ####",
        "0%##/#######",
        "0% ## ## ## ##",
        "00%# %## ######",
    ),
}
# Bare numbers that count as PII only when preceded by a context keyword.
AMBIGUOUS_FORMATS = {"phone": ("%#########", "%##-####", "%## ### ###")}
HARD_NEGATIVE_FORMATS = (
    *AMBIGUOUS_FORMATS["phone"],
    "20##-0%-1#",
    "1#.0%.19##",
    "20##/0%/2# 1#:3#:0#",
    "19##-20##",
    "1#:4#:2#",
    "#.#.##.####",
    "#.##.#.#.#",
    "%##.%##.9##.###",
    "978-#-###-#####-#",
    "################",
    "#############",
    "1#########",
    "########",
    "% ### ### ###",
    "##.#######",
    "## ## ### # #### ##",
    "19## 19## 20## 20##",
    "W@#.#.#",
    "W @ ##.##",
    "H::W",
    "a#:#b:c#:##:#e:f#",
    "Ha##########fHHe#######bH",
)
_MISLEADING_FRACTION = 0.2
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "co.uk", "info")
_SYLLABLES = (
    "an",
    "bel",
    "co",
    "der",
    "e",
    "fin",
    "ga",
    "ho",
    "is",
    "lu",
    "mar",
    "ne",
    "or",
    "the",
    "vi",
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


def generate_synthetic_examples(
    spark: SparkSession, count: int = NUM_EXAMPLES, first_seed: int = 0
) -> DataFrame:
    """Return ``count`` rows of ``text`` and ground-truth ``spans``. Each row is determined solely by its seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(
                    _generate_example(random.Random(seed))
                    for seed in batch["id"].to_pylist()
                ),
                strict=True,
            )
            yield pa.record_batch(
                {
                    "text": pa.array(texts),
                    "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                }
            )

    return spark.range(first_seed, first_seed + count).mapInArrow(
        generate_batches, f"text STRING, spans {SPANS_SCHEMA}"
    )


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    kind = rng.choice(PII_KINDS) if rng.random() < 0.55 else None
    has_keyword = rng.random() < 0.5
    formats = (
        PII_FORMATS[kind] + (AMBIGUOUS_FORMATS.get(kind, ()) if has_keyword else ())
        if kind
        else HARD_NEGATIVE_FORMATS
    )
    value = _fill_template(rng.choice(formats), rng)
    if kind == "card":
        value = next(
            filter(
                passes_luhn, (f"{value[:-1]}{check_digit}" for check_digit in range(10))
            )
        )
    prefix = _fill_template(
        rng.choice(("", "W ", "W W W ", "W W, ", "W ## W ", "W.\n")), rng
    )
    if has_keyword:
        prefix += rng.choice(
            CONTEXT_KEYWORDS[kind] if kind else NON_PII_KEYWORDS
        ) + rng.choice((" ", ": ", " is ", " no. "))
    elif kind and rng.random() < _MISLEADING_FRACTION:
        prefix += rng.choice(NON_PII_KEYWORDS) + _fill_template(" W ", rng)
    suffix = _fill_template(
        rng.choice(("", ".", " W W", ", W", ". W W", " W ##", "\nW")), rng
    )
    return prefix + value + suffix, (
        [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    )


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "%": lambda: str(rng.randrange(2, 10)),
        "O": lambda: str(rng.randrange(1, 256)),
        "H": lambda: format(rng.randrange(16 ** rng.randint(1, 4)), "x"),
        "W": lambda: "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    return "".join(
        generators[symbol]() if symbol in generators else symbol for symbol in template
    )

"""Generate labelled training data by inserting synthetic PII and hard negatives among words from the corpus.

Use this when no labelled data is available. No value is real: each is randomly generated in the format of its kind.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from saldo.functions.columns import named_columns
from saldo.llm.pii.candidates import (
    KINDS,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)
from saldo.llm.pii.features import CUES, OTHER_CUES, UNITS
from saldo.session import checkpoint_counted

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_LABELLED_SCHEMA = pa.schema([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])
_EXCERPT_CHARS = 200

# Template placeholders: # is a digit, N a digit from 2 to 9, H a hex digit, L an uppercase letter, W a word,
# T a top-level domain, O an octet (0-255), Y a year, M a month and D a day.
_FORMATS = {
    "email": [
        "W.W@W.T",
        "W##@W.W.T",
        "W @ W.T",
        "W at W dot T",
        "W [at] W [dot] T",
        "W(at)W.T",
        "W.W (at) W (dot) T",
    ],
    "ip": [
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "2HHH:HHH:HHHH:H:HH:HHHH:HHH:HHHH",
        "2HHH:HHH::HH",
        "fe80::HHHH:HHHH",
    ],
    "card": [
        "4### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
    ],
    "phone": [
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "N## N## ####",
            "1-800-N##-####",
            "+1 (N##) N##-####",
        ),
        *(
            "+N# ### #######",
            "00N# ## #### ####",
            "0N# #######",
            "0N##/#######",
            "0N ## ## ## ##",
            "0N# #### ####",
        ),
    ],
    "ssn": ["1##-N#-N###", "5##-N#-N###", "0N#-##-N###", "7##-0N-###N"],
    "iban": [
        "LL00 #### #### #### #### ##",
        "LL00####################",
        "LL00 LLLL #### #### #### ##",
    ],
}

# These formats count as PII only when preceded by a context cue. Without one, they serve as hard negatives.
_AMBIGUOUS_FORMATS = {
    "card": ["37#############", "4############"],
    "phone": ["N##N######", "N##-####", "6## ### ###", "0N########"],
    "ssn": ["1##N#N###", "4## N# N###"],
}
_HARD_NEGATIVE_FORMATS = [
    *(
        "Y-M-D",
        "D.M.Y",
        "M/D/Y",
        "Y-M-D M:D:D",
        "Y-Y",
        "Y Y Y",
        "M:D:D",
        "YMD",
        "1#########",
        "1############",
    ),
    *(
        "N ### ###",
        "N#.###.###",
        "N##.###.###.###",
        "N#####.##",
        "#.########",
        "N#.######",
        "$N######",
        "N###-N###",
    ),
    *(
        "#.#.#.####",
        "v#.##.#.#",
        "#.#.#.#.#",
        "978-#-###-#####-#",
        "#-###-#####-#",
        "N####-####",
        "LL-Y-######",
    ),
    *(
        "N######",
        "N#######",
        "N##########",
        "N#############",
        "N#################",
        "## ## ## ##",
        "# ## # ### ## #",
    ),
    *(
        "H" * 16,
        "H" * 32,
        "H" * 40,
        "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
        "HH:HH:HH:HH:HH:HH",
        "LL##LLLL########",
    ),
    *(
        "W @W",
        "W@#.##.#",
        "W @ N#.##",
        "W at W dot WW",
        "W=HHHHHHHHHHHHHHHHHH",
        "W/N########/W",
        "LLLL#######LLLL",
    ),
    *(template for templates in _AMBIGUOUS_FORMATS.values() for template in templates),
]


def planted_examples(
    docs: DataFrame, examples: int = 8000, max_excerpts: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate about ``examples`` rows of short ``text`` with ground-truth ``spans``, or none if ``docs`` has no text.

    Context words come from the ``max_excerpts`` texts with the lowest hashes. Only alphabetic words are used, to
    keep unlabelled PII in the corpus from leaking into the examples.
    """
    hashed_df = docs.where("text <> ''").select(
        *named_columns(ticket=f"xxhash64({seed}, text)", text="text")
    )
    excerpt_expr = f"substring(text, 1 + pmod(ticket, greatest(length(text) - {_EXCERPT_CHARS}, 1)), {_EXCERPT_CHARS})"
    excerpts_df, num_excerpts = checkpoint_counted(
        hashed_df.select("ticket", *named_columns(text=excerpt_expr))
        .orderBy("ticket")
        .limit(max_excerpts)
    )
    excerpt_counts_df = excerpts_df.groupBy("ticket", "text").count()
    return excerpt_counts_df.mapInArrow(
        partial(_generate_examples, math.ceil(examples / max(num_excerpts, 1))),
        from_arrow_schema(_LABELLED_SCHEMA),
    )


def _generate_examples(
    per_excerpt: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for excerpt in batch.to_pylist():
            rng = Random(excerpt["ticket"])
            words = [
                word[:20] for word in excerpt["text"].split() if word.isalpha()
            ] or ["text"]
            rows += [
                _build_example(rng, words)
                for _ in range(per_excerpt * excerpt["count"])
            ]
        yield pa.RecordBatch.from_pylist(rows, _LABELLED_SCHEMA)


def _build_example(rng: Random, words: list[str]) -> dict:
    kind = rng.choice([*KINDS, "phone"]) if rng.random() < 0.4 else None
    if kind:
        template = rng.choice(_FORMATS[kind] + _AMBIGUOUS_FORMATS.get(kind, []))
        value = _with_checksum(kind, _fill_template(template, rng, words))
        cue = (
            rng.choice(CUES[kind])
            if template not in _FORMATS[kind] or rng.random() < 0.4
            else ""
        )
        unit = ""
    else:
        value = _fill_template(rng.choice(_HARD_NEGATIVE_FORMATS), rng, words)
        cue = rng.choice(OTHER_CUES) if rng.random() < 0.3 else ""
        unit = f" {rng.choice(UNITS)}" if rng.random() < 0.15 else ""
    prefix = "".join(f"{word} " for word in rng.choices(words, k=rng.randrange(8)))
    if cue:
        prefix += rng.choice([cue, cue.title()]) + rng.choice(
            [" ", ": ", f" {rng.choice(words)} "]
        )
    suffix = " ".join(
        [rng.choice(["", "", ".", ","]), *rng.choices(words, k=rng.randrange(8))]
    )
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}]
        if kind
        else []
    )
    return {"text": prefix + value + unit + suffix, "spans": spans}


def _fill_template(template: str, rng: Random, words: list[str]) -> str:
    placeholder_values = {
        "#": string.digits,
        "N": string.digits[2:],
        "H": string.hexdigits[:16],
        "L": string.ascii_uppercase,
        "W": words,
        "T": ("com", "org", "net", "de", "fr", "es", "io"),
        "O": range(256),
        "Y": range(1950, 2040),
        "M": range(1, 13),
        "D": range(1, 29),
    }
    return "".join(
        str(rng.choice(placeholder_values.get(char, char))).zfill(2 * (char in "MD"))
        for char in template
    )


def _with_checksum(kind: str, value: str) -> str:
    if kind == "card":
        return value[:-1] + str(-luhn_remainder(extract_digits(value[:-1]) + "0") % 10)
    return (
        f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        if kind == "iban"
        else value
    )

"""Synthetic training data for an unannotated corpus: generated PII and hard negatives inserted into its sentences."""

import random
import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.documents import select_keyed_texts
from tillwatch.llm.pii_spans import CUES, is_iban, passes_luhn

EXAMPLE_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
    }
)

# In the templates below, each of these symbols expands to one random character, or to n if followed by <n>.
# A tilde expands to a word from the corpus.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "$": "0123456789ABCDEF",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

# Maps each kind to its cue category, standalone templates, and templates that count as PII only after a cue word.
_PII_TEMPLATES = {
    "spelled_email": (
        "contact",
        (
            "~ at ~ dot com",
            "~.~ [at] ~ [dot] org",
            "~(at)~.de",
            "~## AT ~ DOT net",
            "~ @ ~.fr",
            "~@~ dot co dot uk",
        ),
        ("~ at ~.com",),
    ),
    "ipv6": (
        "network",
        (
            "2001:%<4>:%<4>:%<4>:%<4>:%<4>:%<4>:%<4>",
            "2a0#:%<3>::%<2>",
            "fe80::%<4>:%<4>:%<3>:%<4>",
        ),
        (),
    ),
    "account_number": (
        "payment",
        (
            "#<16>",
            "4#<3> #<4> #<4> #<4>",
            "5#<3>-#<4>-#<4>-#<4>",
            "#<4>.#<4>.#<4>.#<4>",
        ),
        (),
    ),
    "local_phone": (
        "phone",
        (
            "(#<3>) #<3>-#<4>",
            "#<3>-#<3>-#<4>",
            "#<3>.#<3>.#<4>",
            "1-800-#<3>-#<4>",
            "0# ## ## ## ##",
            "0#<3>/#<7>",
        ),
        (
            "#<10>",
            "#<3>-#<4>",
            "#<3> #<3> #<4>",
            "0#<4> #<6>",
            "6## #<3> #<3>",
            "0## #<4> #<4>",
        ),
    ),
    "national_id": ("identity", ("#<3>-##-#<4>",), ("#<9>", "#<3> ## #<4>")),
    "iban": (
        "payment",
        (
            "DE#<20>",
            "DE## #<4> #<4> #<4> #<4> ##",
            "GB## ^<4> #<4> #<4> #<4> ##",
            "ES#<22>",
        ),
        (),
    ),
    "secret": (
        "credential",
        ("AKIA^<12>#^#^", "ghp_*<35>#", "sk-*<31>#"),
        ("%<32>", "%<40>", "$<40>", "*<23>#"),
    ),
}
_PASSWORD_TEMPLATES = ("~!#<4>", "*<10>", "^~~##")

# Values that match the candidate patterns but are not PII.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "20##-1#-0# 1#:3#:0#",
        "19##-20##",
        "1#:4#:2#",
        "20##0#1#",
    ),
    *(
        "#<7>",
        "#<9>",
        "#<10>",
        "#<13>",
        "#<16>",
        "#<18>",
        "# #<3> #<3>",
        "#<3>.#<3>.#<3>",
        "##.#<6>",
        "#<6>.##",
    ),
    *(
        "978-#-#<4>-#<4>-#",
        "#<5>-#<4>",
        "##.#.#<5>.#<3>",
        "## ## #<3> # ## #<4> ##",
        "#<4> #<4> #<4> #<4> #<4>",
    ),
    *(
        "1##.##.2#.1##",
        "9##.#<3>.##.#",
        "#<3> #<3> #<3> #<3>",
        "#<5> ## #<4> #<3> #<5>",
        "^^##^<4>#<8>",
    ),
    *(
        "%<32>",
        "%<40>",
        "%<8>-%<4>-%<4>-%<4>-%<12>",
        "~_~_~_~_v#",
        "~-~-~-~-20##",
        "~/~/~/~#",
        "~::~",
        "%%:%%:%%",
    ),
    *("~: ~~", "~ = ~~", '~="~_~"', "https://~.org/~/#<4>", "~ at ~.~", "~ at ~.com"),
)
_CUE_SEPARATORS = (" ", ": ", " is ", " no. ", "=", ' = "')
_ASSIGNMENT_SEPARATORS = (": ", "=", ' = "', " = ")
_ENDINGS = ("", "", "", ".", ",", "!", ")")

_SENTENCE_CHARACTERS = 160


def generate_synthetic_examples(
    docs: DataFrame, count: int = 6_000, max_documents: int = 1_000
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` using words from at most ``max_documents`` documents."""
    excerpt = F.substring(
        "text", (F.length("text") / 2).cast("int"), F.lit(_SENTENCE_CHARACTERS)
    )
    # Spark collects the top N rows from every task, so downsample to roughly the final size first.
    excerpts = select_keyed_texts(docs).select(
        F.xxhash64("document").alias("lot"), excerpt.alias("middle")
    )
    sample = (
        excerpts.where(F.col("lot") % max(docs.count() // max_documents, 1) == 0)
        .orderBy("lot")
        .limit(max_documents)
    )
    sentences = [re.findall(r"[^\W\d_]+[.,]?", row.middle) for row in sample.collect()]
    sentences = [words for words in sentences if words] or [["lorem", "ipsum", "dolor"]]

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                _generate_example(random.Random(seed), sentences)
                for seed in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(examples, EXAMPLE_SCHEMA)

    return docs.sparkSession.range(count).mapInArrow(
        generate_batches, from_arrow_schema(EXAMPLE_SCHEMA)
    )


def _generate_example(rng: random.Random, sentences: list[list[str]]) -> dict:
    words = rng.choice(sentences)
    kind = rng.choice(list(_PII_TEMPLATES)) if rng.random() < 0.5 else None
    category, standalone_templates, cued_templates = (
        _PII_TEMPLATES[kind] if kind else ("harmless", _HARD_NEGATIVE_TEMPLATES, ())
    )
    if rng.random() < 0.5:
        prefix = ""
        template = rng.choice(standalone_templates)
    elif kind == "secret" and rng.random() < 0.3:
        prefix = rng.choice(CUES[category]) + rng.choice(_ASSIGNMENT_SEPARATORS)
        template = rng.choice(_PASSWORD_TEMPLATES)
    else:
        prefix = rng.choice(CUES[category]) + rng.choice(_CUE_SEPARATORS)
        template = rng.choice(standalone_templates + cued_templates)
    if kind == "account_number" and rng.random() < 0.3:
        prefix = _fill_template(
            rng.choice(("## ", "#<4> ", "1##.##.2#.1## ")), rng, words
        )

    while not _is_valid_value(kind, value := _fill_template(template, rng, words)):
        continue
    insert_at = rng.randrange(len(words) + 1)
    before = " ".join([*words[:insert_at], prefix])
    after = " ".join(
        ['"' if prefix.endswith('"') else rng.choice(_ENDINGS), *words[insert_at:]]
    )
    return {
        "text": before + value + after,
        "spans": [(kind, len(before), len(before + value))] if kind else [],
    }


def _fill_template(template: str, rng: random.Random, words: list[str]) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[1] == "~":
            return rng.choice(words).rstrip(".,").lower()
        return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2] or 1)))

    return re.sub(r"([~#%$^*])(?:<(\d+)>)?", expand_placeholder, template)


def _is_valid_value(kind: str | None, value: str) -> bool:
    if kind == "account_number":
        return passes_luhn(re.sub(r"\D", "", value))
    return kind != "iban" or is_iban(value)

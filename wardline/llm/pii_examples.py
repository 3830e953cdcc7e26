"""Synthetic training data for the PII tagger, for use when no annotated corpus is available.

All values are generated randomly from the templates below; none is real PII or a real credential.
Hard negatives that resemble PII, such as versions and order numbers, are mixed in unlabelled.
"""

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.llm.pii_features import TITLES
from wardline.llm.pii_patterns import Span, extract_digits, luhn_checksum
from wardline.llm.workers import Batches, map_batches

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Template syntax: # is a digit, {name} is one of the fields below, and < > delimit the PII span.
_ENTITY_TEMPLATES = {
    "email": (
        "<{box}@{word}.{domain}>",
        "<{box}@{word}#.{word}.{domain}>",
        "<{box} at {word} dot {domain}>",
        "<{box} [at] {word} [dot] {domain}>",
        "<{box} (at) {word}.{domain}>",
    ),
    "ip": (
        "<{byte}.{byte}.{byte}.{byte}>",
        "<{byte}.{byte}.{byte}.{byte}>",
        "<2001:db8::{hex4}:{hex4}>",
        "<2001:db8:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}>",
    ),
    "card": (
        "<################>",
        "<################>",
        "<###############>",
        "<#### #### #### ####>",
        "<####-####-####-####>",
        "<#### ###### #####>",
    ),
    "phone": (
        "<+# (###) ###-####>",
        "<+# ### ### ####>",
        "<+#-###-###-####>",
        "<+## ## #### ####>",
        "<+## # ## ## ## ##>",
        "<+###########>",
        "<(###) ###-####>",
        "<###-###-####>",
        "{call} <###.###.####>",
        "{call} <0## #### ####>",
        "{call} <0# ## ## ## ##>",
        "{call} <##########>",
    ),
    "ssn": ("<###-##-####>", "SSN: <###-##-####>", "SSN <#########>"),
    "secret": (
        '{key} = "<{hex}>"',
        '{key} = "<{base62}>"',
        "{key}: <{hex}>",
        "{key}=<{base62}>",
        "{key}: '<{base62}>'",
        "Bearer <{base62}>",
        "<{issuer}{base62}>",
    ),
    "name": (
        "{title} <{Word} {Word}>",
        "{title}. <{Word} {Word}>",
        "{title} <{Word}>",
        "{title}. <{Word}>",
        "Name: <{Word} {Word}>",
        "name is <{Word} {Word}>",
    ),
    "address": ("<{byte} {Word} {street}>", "<#### {Word} {Word} {street}>"),
    "birthdate": ("{born} <19##-0#-1#>", "{born} <0#/1#/19##>", "{born} <1#.0#.19##>"),
}
_HARD_NEGATIVE_TEMPLATES = (
    "version #.#",
    "Version #.#.##",
    "v#.##.#",
    "{Word} #.#",
    "{Word}, version #",
    "19##",
    "20##",
    "#",
    "##",
    "###",
    "#####",
    "##.##",
    "$#,###.##",
    "##%",
    "20##-0#-1#",
    "0#/1#/20##",
    "1#.0#.20##",
    "1#:##:##",
    "19##-20##",
    "###-###",
    "order ##########",
    "#########",
    "ISBN 978-#-###-#####-#",
    "#############",
    "## ## ### #",
    "19## 19## 20##",
    "{byte}.{byte}.9##.{byte}",
    "3##.{byte}.{byte}.{byte}",
    "commit {hex}",
    "sha256: {hex}",
    '{word} = "{word}"',
    "{key} {word}",
    "{word}##",
    "@{word}",
    "{word}# {word}## {word}###",
    "https://{word}.{domain}/{word}/####",
    "at {word}",
    "dot {word}",
    "{byte} {Word}",
    "{byte} {Word} {Word}",
    "# {Word} {Word}",
    "#### {Word} {Word} {Word}",
    "{Word} {Word}",
    "{word} {street}",
    "{title} {word}",
)
_FIELD_CHOICES = {
    "domain": ("com", "org", "net", "de", "fr", "example"),
    "call": ("phone", "Phone:", "Tel.", "tel:", "call", "mobile", "fax"),
    "key": (
        "token",
        "secret",
        "password",
        "key",
        "api_key",
        "apikey",
        "access_token",
        "auth",
    ),
    "issuer": ("sk-", "sk_live_", "ghp_", "xoxb-"),
    "title": TITLES,
    "street": ("Street", "St", "Avenue", "Ave", "Road", "Lane", "Drive", "Boulevard"),
    "born": ("born", "born on", "DOB:", "date of birth:", "birthday"),
}
_COMMON_WORDS = "the of and to in is on at for with a der und de la el que".split()
_PUNCTUATION = ("", "", "", "", "", "", ",", ".", "!", ";", " |", " -", " *")


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int, seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` rows of ``text`` and ``spans``, deterministically from ``seed``."""
    schema = f"text string, spans {SPANS_TYPE}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def generate_batches(batches: Batches) -> Batches:
        for batch in batches:
            lines = [
                generate_labelled_line(Random(f"{seed}:{row_id}"))
                for row_id in batch["id"]
            ]
            yield pa.record_batch(
                [list(values) for values in zip(*lines)], schema=arrow_schema
            )

    return map_batches(spark.range(num_examples), generate_batches, schema)


def generate_labelled_line(rng: Random) -> tuple[str, list[Span]]:
    """Return a random line of filler words, entities and hard negatives, with its entity spans."""
    text, spans = _generate_filler(rng), []
    for _ in range(rng.randint(1, 3)):
        if rng.random() < 0.45:
            template = rng.choice(
                _HARD_NEGATIVE_TEMPLATES
                if rng.random() < 0.85
                else _ENTITY_TEMPLATES["card"]
            )
            text += _fill_template(rng, template.strip("<>"), is_card=False)
        else:
            [kind] = rng.choices(
                list(_ENTITY_TEMPLATES),
                [len(templates) + 3 for templates in _ENTITY_TEMPLATES.values()],
            )
            rendered = _fill_template(
                rng, rng.choice(_ENTITY_TEMPLATES[kind]), is_card=kind == "card"
            )
            start = rendered.index("<")
            end = rendered.index(">") - 1
            spans.append(Span(kind, len(text) + start, len(text) + end))
            text += rendered.replace("<", "").replace(">", "")
        text += f"{rng.choice(_PUNCTUATION)} {_generate_filler(rng)}"
    return text, spans


class _RandomFields:
    """A mapping for ``str.format_map`` that generates a new random value on every lookup."""

    def __init__(self, rng: Random):
        self._random = rng

    def __getitem__(self, name: str) -> str:
        rng = self._random
        match name:
            case "word" | "Word":
                word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
                return word.capitalize() if name == "Word" else word
            case "box":
                suffix = rng.choice(["", "", ".{word}", "_{word}", "{byte}", ".{byte}"])
                return self["word"] + suffix.format_map(self)
            case "byte":
                return str(rng.randrange(rng.choice([10, 100, 256, 256])))
            case "hex" | "hex4":
                return rng.randbytes(
                    2 if name == "hex4" else rng.choice([16, 20, 32])
                ).hex()
            case "base62":
                alphabet = string.ascii_letters + string.digits
                return (
                    "".join(rng.choices(alphabet, k=rng.randint(20, 48))) + self["byte"]
                )
        return rng.choice(_FIELD_CHOICES[name])


def _fill_template(rng: Random, template: str, is_card: bool) -> str:
    """Fill ``template`` randomly. With 14+ digits, retry until Luhn validity equals ``is_card``."""
    while True:
        text = "".join(
            rng.choice(string.digits) if char == "#" else char for char in template
        )
        digits = extract_digits(text)
        if len(digits) < 14 or (luhn_checksum(digits) == 0) == is_card:
            return text.format_map(_RandomFields(rng))


def _generate_filler(rng: Random) -> str:
    templates = [*_COMMON_WORDS, *["{word}"] * 20, *["{Word}"] * 6]
    words = rng.choices(templates, k=rng.randint(0, 3))
    filler = "".join(f"{word}{rng.choice(_PUNCTUATION)} " for word in words)
    return filler.format_map(_RandomFields(rng))

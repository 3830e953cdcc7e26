"""Synthetic text generation and reference implementations for the corpus operator tests."""

import re
import string

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "row",
        "node",
        "key",
        "path",
        "slot",
        "size",
        "rate",
        "result",
        "found",
        "repeat",
    ),
    *(
        "Score",
        "kept",
        "n_tokens",
        "spans",
        "shard",
        "start",
        "count",
        "_carried_0",
        "a.b",
    ),
)

_SYLLABLES = "ka lo mi ne ru sa té vo bi du".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng, n_words):
    """Generate ``n_words`` random words, averaging about 12 per line."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 11 + [".\n"]) for word in words).rstrip()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(_LOWER))


def reference_components(n_nodes, edges):
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def min_id(ids):
    return min((value for value in ids if value is not None), default=None)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
